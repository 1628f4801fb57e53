"""Exact top-k search by inner product with an impact-ordered index.

Every task indexes a slice of the vectors: for each dimension, the vectors are posted in segments
of about equal value. What a segment adds to a query's scores is its impact. A query takes
the segments in descending order of impact, score at a time, and keeps for each vector the
least it is sure to reach. It stops only once the segments that remain provably cannot lift any other vector
among the best; the vectors that still could be are then scored exactly.

Queries are compared with all vectors, in blocks of both, so that a task holds one block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.vectors import best_answers, distinct_vectors, matrix, usable
from keelson.workspace import ensure_checkpoint_dir

LEVELS = 16
SLICE_ROWS = 16_384
QUERY_ROWS = 1_024
# How often a query looks whether it may stop.
_CHECKS = 8


class ImpactIndex:
    """Segments of postings over integer vectors, one per dimension and level of values."""

    def __init__(self, vectors: np.ndarray, levels: int = LEVELS):
        self._vectors = vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        step = np.maximum(1, -(-(high - low + 1) // levels))
        level = (vectors - low) // step
        self._postings: list[np.ndarray] = []
        dimensions, least, most = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(level[:, d], kind="stable")
            cuts = np.flatnonzero(np.diff(level[order, d])) + 1
            for posting in np.split(order, cuts):
                values = vectors[posting, d]
                self._postings.append(posting)
                dimensions.append(d)
                least.append(values.min())
                most.append(values.max())
        self._dimensions, self._least, self._most = map(np.array, (dimensions, least, most))
        self._firsts = np.flatnonzero(np.diff(self._dimensions, prepend=-1))

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the ``k`` best vectors, and of all that tie with the last."""
        factor = query[self._dimensions]
        ends = factor * self._least, factor * self._most
        lower, upper = np.minimum(*ends), np.maximum(*ends)
        # Impacts count from the least that a dimension adds, so that none is negative.
        base = np.minimum.reduceat(lower, self._firsts)
        impact, slack = lower - base[self._dimensions], (upper - lower)
        order = np.argsort(-(impact + slack), kind="stable")
        sure = np.zeros(len(self._vectors), np.int64)
        unsure = np.maximum.reduceat(slack, self._firsts).sum()
        k = min(k, len(sure))
        members = np.arange(len(sure))
        done = 0
        for stop in np.linspace(len(order) / 2, len(order), _CHECKS).astype(int):
            for segment in order[done:stop]:
                if impact[segment]:
                    sure[self._postings[segment]] += impact[segment]
            done = stop
            left = np.zeros(len(base), np.int64)
            np.maximum.at(left, self._dimensions[order[done:]], (impact + slack)[order[done:]])
            threshold = np.partition(sure, len(sure) - k)[len(sure) - k]
            members = np.flatnonzero(sure + unsure + left.sum() >= threshold)
            if len(members) <= 16 * k:
                break
        scores = self._vectors[members] @ query
        last = np.partition(scores, len(scores) - k)[len(scores) - k]
        return members[scores >= last], scores[scores >= last]


def top_matches(
    vectors: DataFrame,
    key: str,
    vector: str,
    asks: Column,
    k: int,
    scale: int = 256,
    slice_rows: int = SLICE_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row for which ``asks`` holds.

    Components become ``floor(scale * x)`` and scores are integers. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id and a query is not its own answer.

    Defined cases: vectors that are null or empty, or hold a null or a number that is not finite, take
    no part, nor do rows without a key; shorter vectors are filled up with zeros; rows that
    repeat a key count once per distinct vector; an empty table gives no answers.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable_rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull())
    rows = usable_rows.select(
        F.col(key).alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
    )
    known = distinct_vectors(rows, k + 1).checkpoint()
    n, n_asking, width = known.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    n_slices, n_blocks = -(-n // slice_rows) or 1, -(-n_asking // query_rows) or 1
    # Both sides need keys of one type to meet.
    part = F.pmod("group", F.lit(n_slices)).cast("int").alias("slice")
    block = F.pmod(F.xxhash64("group"), F.lit(n_blocks)).cast("int").alias("block")
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    there = known.select("vector", "ids", part, every_block)
    asking = known.where("asks").select("group", "vector", every_slice, block)

    def search(there: pa.Table, queries: pa.Table) -> pa.Table:
        groups, places, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(there) and len(queries):
            index = ImpactIndex(matrix(there["vector"], width))
            for group, query in zip(queries["group"].to_numpy(), matrix(queries["vector"], width), strict=True):
                found, score = index.search(query, k + 1)
                groups.append(np.full(len(found), group))
                places.append(found)
                scores.append(score)
        at = np.concatenate(places)
        ids = there["ids"].take(pa.array(at)).cast(pa.list_(pa.int64()))
        return pa.table({"group": np.concatenate(groups), "ids": ids, "score": np.concatenate(scores)})

    found = (
        there.groupBy("slice", "block")
        .cogroup(asking.groupBy("slice", "block"))
        .applyInArrow(search, "group long, ids array<long>, score long")
    )
    queries = rows.where("asks").select("id", F.xxhash64("vector").alias("group")).distinct()
    return best_answers(found, queries, k)
