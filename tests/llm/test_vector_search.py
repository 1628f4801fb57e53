"""Vector searches against brute force, with unusable vectors, ties and many equal ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import curve_search, impact_search

SCHEMA = "vec_id long, embedding array<float>, group string, score int"


def rows(n: int, width: int = 12, equal: int = 80):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(n, width)).astype(np.float32)
    vectors[:equal] = vectors[0]
    return [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]


UNUSABLE = [(9000, None, "x", 1), (9001, [1.0, None], "x", 1), (9002, [float("nan")] * 12, "x", 1), (9003, [float("inf")] * 12, "x", 1), (None, [1.0] * 12, "x", 1)]


def expected(data, k, asks, change=lambda x: x):
    ids = np.array([r[0] for r in data])
    vectors = change(np.array([r[1] for r in data], np.float32).astype(float))
    found = []
    for i in np.flatnonzero(asks(ids)):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        found += [(int(ids[i]), rank + 1, int(ids[j])) for rank, j in enumerate(order)]
    return sorted(found)


@pytest.mark.parametrize(("slice_rows", "query_rows"), [(16_384, 1_024), (90, 20)])
def test_impact_search_is_exact(spark, slice_rows, query_rows):
    data = rows(600)
    table = spark.createDataFrame(data + UNUSABLE, SCHEMA)
    found = impact_search.top_matches(table, "vec_id", "embedding", F.col("vec_id") % 5 == 0, 5, slice_rows=slice_rows, query_rows=query_rows)
    want = expected(data, 5, lambda i: i % 5 == 0, lambda v: np.floor(v * 256))
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()) == want


def test_curve_search_recall(spark):
    data = rows(6000)
    table = spark.createDataFrame(data + UNUSABLE + [(9004, [0.0] * 12, "x", 1)], SCHEMA)
    found = curve_search.nearest(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 10, block_rows=200).collect()
    want = expected(data, 10, lambda i: i % 20 == 0)
    assert len(found) == len(want)
    hits = {(r["query_id"], r["vec_id"]) for r in found} & {(q, v) for q, _, v in want}
    assert len(hits) >= 0.9 * len(want)


def test_queries_see_their_whole_share_of_a_curve(spark):
    data = rows(600, equal=1)
    table = spark.createDataFrame(data, SCHEMA)
    asks = F.col("vec_id") % 5 == 0
    found = curve_search.nearest(table, "vec_id", "embedding", asks, 5, curves=1, share=1.0, block_rows=50)
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()) == expected(data, 5, lambda i: i % 5 == 0)


def test_few_and_no_vectors(spark):
    for search in (impact_search.top_matches, curve_search.nearest):
        three = spark.createDataFrame(rows(3, equal=1), SCHEMA)
        assert search(three, "vec_id", "embedding", F.lit(True), 5).count() == 6
        assert search(three.where("false"), "vec_id", "embedding", F.lit(True), 5).count() == 0


@pytest.mark.parametrize(("width", "bits"), [(2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_steps_to_neighbours(width, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), axis=-1).reshape(-1, width)
    places = curve_search.hilbert_places(cells, bits)
    assert sorted(places.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
