"""Which words and numbers count as personal data, on a labelled set of made-up texts."""

import re

from pyspark.sql import functions as F

from keelson.llm import personal_data

# Made-up texts; personal data stands in [[ ]].
LABELLED = (
    "Dear [[John Smith]], your parcel waits.",
    "Yesterday [[Anna Kowalska]] called [[Hans Müller]] about it.",
    "[[Prof. Ada Byron]] and [[Екатерина Орлова]] wrote it.",
    "[[Dr. Mark Will]] spoke. Mark the day. Will it rain? Then [[Will]] left.",
    "[[Mr Zoran Żak]] met the Board of Trade in New York.",
    "Install version 10.20.30.40 or v1.2.3.4 on [[10.20.30.40]].",
    "See ISBN 9783161484100 and order 1234 5678 9012 3456.",
    "Card [[4111 1111 1111 1111]] or [[5500005555555559]] works.",
    "King Street and Green Park are closed. The Art of War is not.",
    "Mail [[anna@example.org]] or call [[(555) 123-4567]].",
)


def test_labelled_texts(spark):
    rows = [(i, re.sub(r"\[\[|\]\]", "", text)) for i, text in enumerate(LABELLED)]
    table = spark.createDataFrame(rows, "id int, text string")
    found = {r["id"]: r["found"] for r in table.select("id", personal_data.entities(F.col("text")).alias("found")).collect()}
    assert found == {i: re.findall(r"\[\[(.*?)\]\]", text) for i, text in enumerate(LABELLED)}
    replaced = {r["id"]: r["text"] for r in personal_data.replace_personal_data(table, "k").collect()}
    for i, text in enumerate(LABELLED):
        around = re.split(r"\[\[.*?\]\]", text)
        assert re.fullmatch("(.+?)".join(map(re.escape, around)), replaced[i])
        assert not any(value in replaced[i].replace("version 10.20.30.40", "") for value in found[i] if value != "Will")
    assert "Ż" not in replaced[4]


def test_surrogates_do_not_depend_on_other_documents(spark):
    names = [n for lists in personal_data.GIVEN_NAMES.values() for n in lists]
    assert len(set(names)) == len(names)
    people = spark.createDataFrame([(f"{n} Smith", f"Mr {n}a Smith and {n} Smith.") for n in names], "person string, text string").checkpoint()
    together = {r["person"]: r["text"] for r in personal_data.replace_personal_data(people, "k").collect()}
    assert len(set(together.values())) == len(names)
    alone = people.where(F.col("person") == "John Smith")
    assert personal_data.replace_personal_data(alone, "k").first()["text"] == together["John Smith"]
    assert personal_data.collisions(people, "k").count() == 0
