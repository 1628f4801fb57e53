"""Jobs over the text tables: each applies one operator to its whole table.

Every function takes ``(spark, tables_dir)``, or the rows of its table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    curve_search,
    impact_search,
    jaccard_join,
    language,
    language_model,
    main_text,
    manifest,
    mixing,
    packing,
    personal_data,
    quality,
    repeats,
    token_file,
)
from keelson.llm.rows import table
from keelson.workspace import run_folder

# Fixes the surrogates for personal data. Pass a secret of your own where texts leave the house.
SURROGATE_KEY = "keelson"


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file, read it back and describe each document in it."""
    path = run_folder(spark, "token-file")
    token_file.write_token_file(table(spark, tables_dir, "documents"), path)
    return token_file.read_documents(spark, path).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into windows of 1024 ids and describe each piece."""
    return packing.pack_documents(table(spark, tables_dir, "documents")).select(
        F.col("key").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.repetitions(table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of five-word runs are at least 80% alike."""
    groups = jaccard_join.similar_groups(table(spark, tables_dir, "documents"))
    return groups.select(
        F.col("key").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text alone.

    A quarter of the documents, chosen by their id, is held out from learning.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(profiles)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def scored_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality of every document by its text alone, learned from the labelled ones.

    A quarter of the documents, chosen by their id, is held out from learning.
    """
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    score = quality.quality_of(quality.learn_quality(docs, labels.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = SURROGATE_KEY) -> DataFrame:
    """All documents with surrogates for personal data, and how many pieces were replaced."""
    docs = table(spark, tables_dir, "documents")
    counted = docs.withColumn("n_replaced", F.coalesce(F.size(personal_data.entities(F.col("text"))), F.lit(0)))
    return personal_data.replace_personal_data(counted, key)


def exact_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every embedding whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings")
    return impact_search.top_matches(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=5)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest embeddings for every embedding whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return curve_search.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    texts = main_text.extract_pages(table(spark, tables_dir, "pages"))
    return texts.select(F.col("key").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents; a fifth, chosen by id, is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(docs, "doc_id", "text", held_out).withColumnRenamed("key", "doc_id")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in every document: their number, the longest one, and digests of all runs
    and of the text that is left when each run is cut to one period."""
    found = docs.select("doc_id", repeats.collapse_runs()(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    by_length = F.transform("runs", lambda run: F.struct(run.length, (-run.start).alias("start"), (-run.period).alias("period")))
    described = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(by_length).alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = F.col("longest.length"), -F.col("longest.period")
    return described.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def verified_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write a manifest of all documents and check the texts ``received`` against its root.

    Each document comes with its leaf, the digests of its source and of the whole table, a digest of its proof, and the
    root that the received text leads to.
    """
    leaf, received = (manifest.row_digest("doc_id", "source", "lang", "n_chars", text) for text in ("text", "received"))
    path = run_folder(spark, "manifest")
    manifest.write_manifest(spark, docs.select("doc_id", "source", leaf.alias("leaf"), received.alias("received")), path)
    found = manifest.prove(spark, path).withColumn("folded_root", manifest.folded(F.col("row.received"), F.col("steps")))
    siblings = F.flatten(F.transform("steps", lambda step: F.array(step.before, step.after)))
    return found.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
