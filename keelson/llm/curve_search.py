"""Approximate nearest neighbours by several shifted Hilbert curves.

Each curve projects the vectors to a few random directions, shifts them, and orders them by the
place that the Hilbert curve passes them. Vectors that are close on a curve are close in
space; the reverse holds often, and several curves with other directions and shifts
make up for the rest. Every curve is cut into blocks of equal size. A query is
compared exactly with its own block and its neighbours on each curve, and the answers are merged.
Near the ends of a curve it sees more blocks of the other side instead.

The blocks that a query sees are a fixed share of a curve, so that recall does not fall as the table
grows. The share must suit the data: vectors without structure in many dimensions need a
large one, and then the curves save little against comparing with everything.

Nearness is the inner product. An extra coordinate gives all vectors the same length for
ordering, which makes the largest inner product the nearest point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.vectors import best_answers, distinct_vectors, matrix, usable
from keelson.workspace import ensure_checkpoint_dir

CURVES = 16
# Finds 95% to 97% of the true neighbours of vectors without structure in 64 dimensions, at 50 to 200 blocks.
SHARE = 0.08
BLOCK_ROWS = 1024
# Vectors whose places decide where the blocks of a curve begin.
SAMPLE_ROWS = 50_000

_DIMENSIONS = 10
_BITS = 6


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of every row of ``cells`` (integers below ``2 ** bits``) on the Hilbert curve.

    Works from the highest bit down: each bit tells which way the finer parts of the curve are
    turned and mirrored. A Gray code then orders the corners.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            upper = (x[i] >> np.uint64(bit)) & one > 0
            exchanged = np.where(upper, 0, (x[0] ^ x[i]) & below).astype(np.uint64)
            x[0] ^= np.where(upper, below, exchanged)
            x[i] ^= exchanged
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & one > 0, np.uint64((1 << bit) - 1), 0).astype(np.uint64)
    x ^= turned
    places = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            places = (places << one) | ((axis >> np.uint64(bit)) & one)
    return places


class Curves:
    """Random projections, each with its own shift, and where the blocks of each curve begin."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int, blocks: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self._longest = longest
        width = sample.shape[1] + 1
        dimensions = min(_DIMENSIONS, width)
        self._axes = [np.linalg.qr(random.normal(size=(width, width)))[0][:, :dimensions] for _ in range(curves)]
        self._shifts = random.random((curves, dimensions))
        projected = [self._extended(sample) @ axes for axes in self._axes]
        self._middles = [p.mean(axis=0) for p in projected]
        self._spreads = [6 * p.std(axis=0) + 1e-9 for p in projected]
        steps = np.arange(1, blocks) * len(sample) // blocks
        self._begins = [np.sort(self._places(c, sample))[steps] for c in range(curves)]

    def _extended(self, vectors: np.ndarray) -> np.ndarray:
        missing = self._longest**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(missing, 0))])

    def _places(self, curve: int, vectors: np.ndarray) -> np.ndarray:
        at = (self._extended(vectors) @ self._axes[curve] - self._middles[curve]) / self._spreads[curve] + 0.5
        shifted = (np.clip(at, 0, 1 - 1e-9) + self._shifts[curve]) / 2
        return hilbert_places((shifted * (1 << _BITS)).astype(np.int64), _BITS)

    def blocks(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each curve, the block of every vector."""
        for curve, begins in enumerate(self._begins):
            yield np.searchsorted(begins, self._places(curve, vectors), side="right").astype(np.int32)


def nearest(
    vectors: DataFrame,
    key: str,
    vector: str,
    asks: Column,
    k: int,
    curves: int = CURVES,
    share: float = SHARE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` nearest vectors found for each row for which ``asks`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product in double
    precision). Ties go to the smaller id; a query is not its own answer.

    Defined cases: vectors that are null, empty or zero, or hold a null or a number that is not
    finite, take no part, nor do rows without a key; shorter vectors are filled up with
    zeros; rows that repeat a key count once per distinct vector; an empty table gives no answers.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")
    ).where(usable(F.col("vector")) & F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    known = distinct_vectors(rows, k + 1).checkpoint()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, width, longest = known.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    part = F.shiftrightunsigned(F.xxhash64("group"), 11) / F.lit(float(1 << 53))
    sample = known.where(part < SAMPLE_ROWS / n).select("vector").toArrow()
    if not len(sample):
        sample = known.limit(1).select("vector").toArrow()
    n_blocks = max(1, round(n / block_rows))
    order = Curves(matrix(sample["vector"], width), longest, curves, n_blocks)
    seen = min(n_blocks, max(3, math.ceil(share * n_blocks)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(pa.chunked_array([batch["vector"]]), width)
            for curve, blocks in enumerate(order.blocks(own)):
                columns = [pa.array(np.full(len(batch), curve, np.int32)), pa.array(blocks)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(batch[c] for c in ("group", "vector", "ids", "asks"))],
                    names=["curve", "block", "group", "vector", "ids", "asks"],
                )

    placed = known.select("group", "vector", "ids", "asks").mapInArrow(
        place, "curve int, block int, group long, vector array<double>, ids array<long>, asks boolean"
    )
    begin = F.greatest(F.least(F.col("block") - seen // 2, F.lit(n_blocks - seen)), F.lit(0))
    near = F.sequence(begin, begin + (seen - 1))
    asking = placed.where("asks").select("curve", F.explode(near).alias("block"), "group", "vector")

    def compare(there: pa.Table, queries: pa.Table) -> pa.Table:
        return nearest_in_block(there, queries, width, k + 1)

    found = (
        placed.select("curve", "block", "vector", "ids")
        .groupBy("curve", "block")
        .cogroup(asking.groupBy("curve", "block"))
        .applyInArrow(compare, "group long, ids array<long>, score double")
    )
    queries = rows.where("asks").select("id", F.xxhash64("vector").alias("group")).distinct()
    return best_answers(found, queries, k)


def nearest_in_block(there: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """Compare every query with every vector of a block and keep each query's ``k`` best vectors.

    At the ``k``-th score all equal ones stay, so that ties can still be settled by id.
    """
    groups, answers, scores = [], [], []
    if len(there) and len(queries):
        own = matrix(there["vector"], width).T
        asked = queries["group"].to_numpy()
        for at in range(0, len(queries), 512):
            products = matrix(queries["vector"][at : at + 512], width) @ own
            least = np.partition(products, max(0, products.shape[1] - k), axis=1)[:, max(0, products.shape[1] - k)]
            row, column = np.nonzero(products >= least[:, None])
            groups.append(asked[at + row])
            answers.append(column)
            scores.append(products[row, column])
    at = np.concatenate([np.empty(0, np.int64), *answers])
    return pa.table(
        {
            "group": np.concatenate([np.empty(0, np.int64), *groups]),
            "ids": there["ids"].take(pa.array(at)).cast(pa.list_(pa.int64())),
            "score": np.concatenate([np.empty(0), *scores]),
        }
    )
