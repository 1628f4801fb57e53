"""Text operators on small tables with nulls, copies, empty texts and odd columns."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import (
    jaccard_join,
    language,
    language_model,
    main_text,
    mixing,
    packing,
    personal_data,
    token_file,
    words,
)
from keelson.llm.elias_fano import SortedValues
from keelson.llm.tokens import ID, encoder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
STORY = " ".join(f"word{i % 37} and{i % 11}" for i in range(60))
TEXTS = [
    (3, STORY),
    (1, STORY + " more"),
    (2, STORY.upper()),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "three short words"),
    (8, "Three SHORT words"),
    (9, "Grüße aus Köln, 日本語 und 🙂 " * 300),
    (None, "a text without a key"),
    (10, "it's  odd\x1c spacing  \n\n here <|endoftext|> now"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with columns that operators might use names of themselves."""
    rows = [(i, t, "s1" if i and i % 2 else None, "x", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_word_hashes_follow_words():
    texts = ["The cat", None, "", " the\tCAT ", "thecat", "b a", "a b"]
    found = words.hash_words(pa.array(texts))
    assert np.diff(found.bounds).tolist() == [2, 0, 0, 2, 1, 2, 2]
    assert found.hashes[:2].tolist() == found.hashes[2:4].tolist()
    assert len(set(found.hashes.tolist())) == 5
    sliced = words.hash_words(pa.array(texts)[3:])
    assert sliced.hashes.tolist() == found.hashes[2:].tolist()


def test_encoder_equals_whole_texts():
    encode = encoder()
    texts = [t for _, t in TEXTS]
    whole = [encode._tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, ID).tolist() for x in encode(texts)] == whole


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64).astype(np.uint32)
    payload = token_file.pack(ids, bits)
    assert len(payload) == -(-len(ids) // 32) * bits * 4
    assert (token_file.unpack(payload, bits, len(ids)) == ids).all()
    assert (token_file.unpack(payload, bits, 70, 45) == ids[45:115]).all()


def test_token_file_round_trip(spark, docs, empty, tmp_path):
    path = str(tmp_path / "ids")
    token_file.write_token_file(docs, path)
    found = sorted(token_file.read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in found] == sorted((i for i, _ in TEXTS), key=lambda i: -1 if i is None else i)
    text_of, everything = dict(TEXTS), []
    for row in found:
        assert row["start"] == len(everything)
        ids = np.frombuffer(row["ids"], ID).tolist()
        assert ids == np.frombuffer(encoder()([text_of[row["key"]]])[0], ID).tolist() + [token_file.END_ID]
        everything += ids
    assert token_file.read_span(spark, path, 5, 900).tolist() == everything[5:905]
    token_file.write_token_file(empty, str(tmp_path / "none"))
    assert token_file.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_packing_loses_nothing_and_pads_nothing(docs, empty):
    pieces = packing.pack_documents(docs.unionByName(docs), window=64).collect()
    by_window: dict = {}
    by_doc = Counter()
    for p in pieces:
        by_window.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"]
        by_doc[p["key"]] += p["length"]
    for window in by_window.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    for key, text in TEXTS:
        assert by_doc[key] == 2 * (len(encoder()([text])[0]) // 4 + 1)
    assert packing.pack_documents(empty).count() == 0


def test_level_choice_lowers_the_sum_of_squares():
    packer = packing.Packer(10)
    rng = np.random.default_rng(3)
    for i in range(300):
        length = int(rng.integers(1, 10))
        counts = packer._counts.copy()

        def sum_after(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 10
            return (after[1:10] ** 2).sum()

        usable = [0] + [level for level in range(1, 11 - length) if counts[level]]
        assert sum_after(packer._best_level(length)) == min(map(sum_after, usable))
        list(packer.add(i, bytes(4 * length)))


def test_mix_reaches_targets(spark, docs, empty):
    many = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, "a").otherwise("b").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.lit("kept").alias("target"),
    )
    rows = mixing.repetitions(many).groupBy("doc.source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("n")
    )
    found = {r["source"]: r for r in rows.collect()}
    # a, b and null weigh 3, 1 and 2; a stops at twice its size and the others share the rest.
    total = sum(r["size"] for r in found.values())
    assert found["a"]["target"] == pytest.approx(2 * found["a"]["size"])
    rest = 1.5 * total - found["a"]["target"]
    assert found["b"]["target"] == pytest.approx(rest / 3)
    assert found[None]["target"] == pytest.approx(rest * 2 / 3)
    for row in found.values():
        assert row["n"] == pytest.approx(row["target"], rel=0.03)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert not {4, 5, 6} & {r["doc_id"] for r in mixed.collect()}
    assert mixing.mix_sources(empty).count() == 0


def brute_force_groups(rows, n=5, threshold=Fraction(4, 5)):
    sets = {}
    for key, text in rows:
        own = tokens(text)
        sets[key] = {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and both >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def near_copies():
    """Chains of copies in which each changes a few words, some unrelated texts, and odd rows."""
    rng = np.random.default_rng(11)
    rows = [(i, t) for i, t in TEXTS if i is not None]
    for family in range(6):
        text = [f"w{rng.integers(400)}" for _ in range(int(rng.integers(20, 150)))]
        for _ in range(12):
            rows.append((len(rows) + 20, " ".join(text)))
            text = list(text)
            for _ in range(int(rng.integers(0, 3))):
                text[int(rng.integers(len(text)))] = f"x{rng.integers(1000)}"
    return rows


@pytest.mark.parametrize("block", [1_000_000, 700])
def test_groups_equal_brute_force(spark, block):
    rows = near_copies()
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = jaccard_join.similar_groups(table, block_ngrams=block).collect()
    assert {r["key"]: (r["size"], r["component"]) for r in found} == brute_force_groups(rows)


def test_groups_of_odd_rows(docs, empty):
    found = jaccard_join.similar_groups(docs.unionByName(docs)).collect()
    assert len(found) == 2 * len(TEXTS)
    by_key = {r["key"]: r["component"] for r in found}
    assert (by_key[1], by_key[2], by_key[3]) == (1, 1, 1)
    assert (by_key[4], by_key[5], by_key[6], by_key[8], by_key[None]) == (4, 5, 6, 7, None)
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 4, 5, 6, 7, 9, 10, None}
    assert jaccard_join.similar_groups(empty).count() == 0


@pytest.mark.parametrize("tasks", ["4", "64"])
def test_near_copies_do_not_report_from_every_task(spark, tasks):
    """Made-up texts: 40 near copies of one text, and 40 texts of which a tenth is common to all."""
    story = [f"s{i}" for i in range(600)]
    copies = [" ".join([*story[:at], "changed", *story[at + 1 :]]) for at in range(0, 600, 15)]
    others = [" ".join([*story[:60], *(f"o{k}x{i}" for i in range(540))]) for k in range(40)]
    table = spark.createDataFrame(list(enumerate(copies + others)), "doc_id long, text string").repartition(8)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        reports = jaccard_join._shared_excess(table, "text", 5, Fraction(3, 5)).count()
        groups = {r["key"]: r["component"] for r in jaccard_join.similar_groups(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert reports <= 3 * len(copies + others)
    assert groups == {key: 0 if key < 40 else key for key in range(80)}


def test_near_copies_are_dropped_by_row(spark):
    other = " ".join(f"quite{i} different{i}" for i in range(50))
    rows = [(1, STORY), (2, STORY + " more"), (2, other), (None, STORY), (None, other + " end"), (3, None), (3, "")]
    table = spark.createDataFrame(rows, "key long, text string").withColumn("_dropped", F.lit(1))
    kept = jaccard_join.keep_one_per_group(table, "key").collect()
    assert {(r["key"], r["text"]) for r in kept} == {(1, STORY), (2, other), (3, None), (3, "")}


def test_language_profiles(spark, empty):
    english = "the cat and the dog went to the house with the other thing and then they were there"
    german = "der hund und die katze gingen in das haus mit dem anderen ding und dann waren sie da"
    rows = [(english, "en"), (german, "de"), (None, "de"), ("egal", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.languages == ["de", "en"]
    asked = ["WITH THE OTHERS, THEN!", "und dann die anderen 123", None, "", "123 !!"]
    table = spark.createDataFrame([(t,) for t in asked], "text string")
    found = [r[0] for r in table.select(language.language_of(profiles)(F.col("text"))).collect()]
    assert [r["language"] for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = language.learn_profiles(empty.withColumn("lang", F.lit("en")))
    assert nothing.closest("any text") == ("und", 0.0)


# Invented people, numbers and secrets.
PRIVATE = (
    "Mail ada.b7@mail4.example.com or +1 (068) 555-2748, host 175.102.247.55, card 3627072101032239, "
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962". Mr John Smith met Mrs. Ada Byron and Госпожа Анна Петрова.'
)


def test_surrogates_keep_form_and_identity(spark, docs, empty):
    rows = [(1, PRIVATE), (2, "Again ADA.B7@MAIL4.EXAMPLE.COM and ada.b7@mail4.example.com"), (3, "Odd  mark 1.2.3.4"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(table, "k").collect()}
    shape = re.fullmatch(
        r"Mail ([a-z]{3}\.[a-z]\d@[a-z]{4}\d\.[a-z]{7}\.com) or (\+1 \(\d{3}\) \d{3}-\d{4}), host ([\d.]+), card (\d{16}), "
        r'token = "([0-9a-f]{40})"\. Mr (\w+) \w{5} met Mrs\. (\w+) \w{5} and Госпожа (\w+) \w{7}\.',
        found[1],
    )
    assert shape
    assert not any(part in PRIVATE for part in shape.groups())
    assert shape[6] in personal_data.GIVEN_NAMES["male", "Latin"]
    assert shape[7] in personal_data.GIVEN_NAMES["female", "Latin"]
    assert shape[8] in personal_data.GIVEN_NAMES["female", "Cyrillic"]
    assert all(int(part) < 256 for part in shape[3].split("."))
    assert found[2].endswith(shape[1])
    assert found[3].startswith("Odd  mark ") and not found[3].endswith("1.2.3.4")
    assert found[4] is None
    clean = docs.where("doc_id < 9")
    assert sorted(personal_data.replace_personal_data(clean, "k").collect(), key=str) == sorted(clean.collect(), key=str)
    assert personal_data.replace_personal_data(empty, "k").count() == 0


def test_surrogates_never_merge(spark):
    values = spark.range(10_000).select(F.format_string("%02d.%02d@ab.org", F.col("id") % 100, F.floor(F.col("id") / 100)).alias("v"))
    assert values.select(personal_data.surrogate(F.col("v"), "k")).distinct().count() == 10_000
    addresses = spark.range(5_000).select(F.format_string("10.0.%d.%d", F.floor(F.col("id") / 250), F.col("id") % 250).alias("v"))
    assert addresses.select(personal_data.surrogate(F.col("v"), "k")).distinct().count() == 5_000


def test_people_with_one_surname_stay_distinct(spark):
    # Invented people.
    rows = [(1, "Mr James Smith left."), (2, "Mr Henry Smith left."), (3, "Mr James Smith left.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(table, "keelson").collect()}
    assert found[1] == found[3] != found[2]
    assert all(re.fullmatch(r"Mr \w+ \w{5} left\.", text) and "Smith" not in text for text in found.values())


def test_national_phones_and_later_mentions(spark):
    # Invented people and numbers.
    rows = [
        (1, "Call (555) 123-4567, 555-123-4567 or 030 12345678 before 2024-01-15, 10.50 or 1990-2000."),
        (2, "Mr John Smith's car. John Smith drove; Smith and John left. Prof. Dr. Ada Byron met Smithson, then Byron."),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(table, "k").collect()}
    assert re.fullmatch(r"Call \(\d{3}\) \d{3}-\d{4}, \d{3}-\d{3}-\d{4} or \d{3} \d{8} before 2024-01-15, 10.50 or 1990-2000\.", found[1])
    assert not any(number in found[1] for number in ("123-4567", "12345678"))
    assert re.fullmatch(
        r"Mr (\w+) (\w{5})'s car\. \1 \2 drove; \2 and \1 left\. Prof\. Dr\. (\w+) (\w{5}) met Smithson, then \4\.", found[2]
    )
    assert not re.search(r"\b(John|Smith|Ada|Byron)\b", found[2])


PAGE = """<html><body class="no-comments"><header><h1>Site</h1><nav><a href=x>Menu</a></nav></header>
<div class="wrap has-sidebar"><div id="cookie-notice">We use cookies</div><article class="post-{n}"><header><h2>Title &amp; more</h2>
<span>By X</span></header><p>First   part &lt;b&gt;<br>line, text.<p>Second <a href=1>link</a> with a < b.</p><div class="ad">Buy</div>
<form>Email<input></form></article><section id="comments"><p>a reader's comment</p></section></div><footer>(c)</footer>
<script>var a="</p>"</script></body></html>"""


def test_main_text_by_host(spark):
    text = "Title & more\n\nFirst part <b> line, text.\n\nSecond link with a < b."
    short = PAGE.replace("{n}", "5").replace("First   part &lt;b&gt;<br>line, text.<p>Second <a href=1>link</a> with a < b.", "x").replace(
        "a reader's comment</p></section>", "</p></section><div>A long line of other text that only this page has</div>"
    )
    rows = [(i, f"https://a.example/{i}", PAGE.replace("{n}", str(i))) for i in range(5)]
    rows += [(5, "https://a.example/5", short), (6, None, PAGE), (7, "nonsense", None), (8, "https://b.example", "")]
    found = {r["key"]: r["text"] for r in main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in (0, 1, 2, 3, 4, 6)} == {text}
    # The host's template decides, not the page's longest container.
    assert found[5] == "Title & more\n\nx"
    assert (found[7], found[8]) == ("", "")


@pytest.mark.parametrize("around", ['div class="site has-sticky-header"', 'section id="header-wrap"', 'form action="/page.aspx"'])
def test_wrappers_of_whole_pages_keep_their_text(around):
    page = (
        f'<body><{around}><div class="header">Site name</div><article><h1>Title</h1><p>The text of the article is here.</p>'
        f"<form>Your mail</form></article></{around.split()[0]}></body>"
    )
    assert main_text.extract_text(page, None) == "Title\n\nThe text of the article is here."


ENTRY = "A sentence of the article that is long enough to be its text. " * 5


@pytest.mark.parametrize(
    "start",
    ["<h1>Title</h1><p>The lead.</p>", "<header><h1>Title</h1></header><p>The lead.</p>", "<h1>Title</h1><div class=text><p>The lead.</p>"],
)
@pytest.mark.parametrize("around", ["article", "div"])
def test_title_and_lead_beside_the_text_are_kept(start, around):
    post = f"<{around} class=post>{start}<div class=entry><p>{ENTRY}</p></div>{'</div>' * start.count('<div')}</{around}>"
    page = f"<body><header><h1>Site</h1></header><div class=page>{post}</div><p>Imprint</p></body>"
    path = main_text.Page(page).best_path()
    assert path == f"/body/div.page/{around}.post"
    assert main_text.extract_text(page, [path]) == f"Title\n\nThe lead.\n\n{ENTRY.strip()}"


def test_rare_templates_keep_their_articles():
    page = f"<body><article><p>A teaser.</p></article><div class=about><h1>About</h1><p>{ENTRY}</p></div></body>"
    assert main_text.extract_text(page, ["/body/article", "/body/div.other"]) == f"About\n\n{ENTRY.strip()}"


@pytest.mark.parametrize(("n", "low_bits", "top"), [(1, 32, 2**40), (5000, 32, 2**45), (5000, 48, 2**60), (0, 32, 2**40)])
def test_sorted_values_find(n, low_bits, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n, dtype=np.uint64))
    queries = np.concatenate([values, values + np.uint64(1), rng.integers(0, top, 500, dtype=np.uint64)])
    index = {int(v): i for i, v in enumerate(values)}
    assert SortedValues(values, low_bits).find(queries).tolist() == [index.get(int(q), -1) for q in queries]


def test_language_model_equals_its_formula(spark, docs, empty):
    rows = near_copies() + [(None, "a text")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = language_model.score_texts(table, "doc_id", "text", F.col("doc_id") % 4 == 1).collect()
    lists = {key: [*tokens(text), None] for key, text in rows}
    training = [own for key, own in lists.items() if key is None or key % 4 != 1]
    count = Counter(w for own in training for w in own)
    after = Counter(pair for own in training for pair in zip(["begin"] + own, own, strict=False))
    context = {**count, "begin": len(training)}
    n = sum(count.values())

    def p(w):
        return (count[w] + 0.5) / (n + 0.5 * (len(count) + 1))

    def p_after(h, w):
        m = max(context.get(h, 0), n / 10_000)
        return (after[h, w] + m * p(w)) / (context.get(h, 0) + m)

    assert len(found) == len(rows)
    for row in found:
        own = lists[row["key"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in count for w in own), n)
        assert row["base_score"] == pytest.approx(sum(math.log10(p(w)) for w in own), rel=1e-9)
        expected = sum(math.log10(p_after(h, w)) for h, w in zip(["begin"] + own, own, strict=False))
        assert row["score"] == pytest.approx(expected, abs=1e-3 * len(own))
    assert language_model.score_texts(empty, "doc_id", "text", F.lit(False)).count() == 0
    untrained = language_model.score_texts(docs, "doc_id", "text", F.lit(True)).collect()
    assert {r["n_known"] for r in untrained} == {0}


def test_near_copies_have_equal_crc_digests(docs):
    """Digests that Spark makes of the packed ids are those of the raw integers."""
    row = packing.pack_documents(docs.where("doc_id = 7")).select("ids", F.crc32("ids").alias("crc")).first()
    assert row["crc"] == zlib.crc32(np.frombuffer(row["ids"], ID).tobytes())


def test_personal_data_in_very_long_words(spark):
    """Made-up text whose words are longer than any real one."""
    long = ["Mr " + "J" + "x" * 100_000, "a@" + "b." * 20_000 + "org", "Mr A" + "'bb" * 20_000, "x " * 500_000, "7" * 100_000]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(long)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(table, "key").collect()}
    assert [len(found[i]) for i in range(5)] == [len(text) for text in long]
    assert found[0] != long[0] and found[3] == long[3]
