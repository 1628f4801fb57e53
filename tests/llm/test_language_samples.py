"""Language profiles learned from samples of large tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.llm import language


def test_rare_languages_and_copies_in_a_sample(spark):
    english = "the cat and the dog went to the house with the other thing and then they were there"
    german = "der hund und die katze gingen in das haus mit dem anderen ding und dann waren sie da"
    many = spark.range(3000).select(F.concat(F.lit(english + " x"), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    copies = spark.range(3000).select(F.lit("qqq zzz " * 20).alias("text"), F.lit("en").alias("lang"))
    few = spark.range(3).select(F.concat(F.lit(german + " "), F.col("id").cast("string")).alias("text"), F.lit("de").alias("lang"))
    profiles = language.learn_profiles(many.union(copies).union(few), max_docs=60)
    assert profiles.languages == ["de", "en"]
    assert profiles.closest("und dann die anderen")[0] == "de"
    assert profiles.closest("with the others, then")[0] == "en"
