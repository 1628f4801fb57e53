"""The quality model on small tables and on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import jobs, quality


def good(rng):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(rng.randint(5, 400))).capitalize()


def bad(rng):
    """Made-up junk: good text with a passage of repeated shouting in it."""
    word = "".join(rng.choices("ABCDEF", k=4)) + "$$"
    return f"{good(rng)} {(word + ' ') * rng.randint(70, 200)}{good(rng)}"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, bad(rng) if i % 4 == 0 else good(rng)) for i in range(600)]
    rows += [(600, None), (601, ""), (602, " \n"), (None, "no key"), (603, "x"), (0, rows[0][1]), (0, rows[0][1])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("its own column"))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 4 > 0)) for i in range(400)] + [(0, 0), (1, None), (None, 1), (600, 0), (9999, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_unseen_texts_are_told_apart(docs, labels):
    score = quality.quality_of(quality.learn_quality(docs, labels))
    scored = docs.select("doc_id", score(F.col("text")).alias("score")).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score == 0 for r in scored if r.doc_id in (600, 601, 602))
    unseen = [(r.score >= 0.7) == (r.doc_id % 4 > 0) for r in scored if r.doc_id and 400 <= r.doc_id < 600]
    assert np.mean(unseen) > 0.97


def test_one_label_or_none_still_gives_scores(docs, labels):
    for some in (labels.where("quality = 1"), labels.where("false")):
        score = quality.quality_of(quality.learn_quality(docs, some))
        assert docs.where(score(F.col("text")).between(0, 1)).count() == docs.count()
    score = quality.quality_of(quality.learn_quality(docs.where("false"), labels))
    assert docs.where("false").select(score(F.col("text"))).collect() == []


def test_passages_cover_whole_texts_and_ignore_their_neighbours():
    long = "word " * 100_000
    texts = [None, "one", long, "", "a b " * 32 + "C", "x" * 1_000_000]
    described, bounds = quality.describe_passages(pa.array(texts))
    assert np.diff(bounds).tolist() == [0, 1, 256, 0, 2, 1]
    for i, text in enumerate(texts):
        alone, _ = quality.describe_passages(pa.array([text], pa.string()))
        assert np.array_equal(alone, described[bounds[i] : bounds[i + 1]])


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = jobs.scored_quality(spark, tables).where("held_out")
    right = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").select(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert right.first()[0] > 0.98
