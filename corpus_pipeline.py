"""Turn the raw documents into packed training windows.

Each stage works on everything that the stage before it kept: texts whose language cannot be told go,
one document of each group of near copies stays, personal data is replaced, sources are
mixed to their target weights, and the result is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import jaccard_join, language, mixing, packing, personal_data
from keelson.llm.jobs import SURROGATE_KEY
from keelson.llm.rows import table
from keelson.workspace import run_folder


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents have."""
    language_of = language.language_of(language.learn_profiles(docs))
    return docs.where(language_of(F.col("text"))["language"] != language.UNDETERMINED)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word runs are at least 80% alike."""
    return jaccard_join.keep_one_per_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return personal_data.replace_personal_data(docs, SURROGATE_KEY)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Windows of at most 1024 token ids, one row per piece of a document."""
    return packing.pack_documents(docs).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", with_known_language),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
