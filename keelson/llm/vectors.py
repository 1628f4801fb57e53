"""Shared steps of the vector searches: usable vectors, equal vectors, and merged answers.

Equal vectors score alike against anything, so a search only needs to know each
distinct vector and the smallest ids that have it. That keeps a vector that very many rows
share from filling a task, and loses no answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """One row per distinct ``vector`` of a table of ``id``, ``vector`` and ``asks``.

    Returns ``group`` (a hash of the vector), ``vector``, ``ids`` (its ``keep`` smallest ids)
    and ``asks`` (whether a query has it).
    """
    keyed = vectors.withColumn("group", F.xxhash64("vector"))
    smallest = Window.partitionBy("group").orderBy("id")
    few = keyed.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= keep)
    ids = few.groupBy("group").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    asking = keyed.where("asks").select("group").distinct().withColumn("asks", F.lit(True))
    return ids.join(asking, "group", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    values, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def best_answers(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best answers of each query, ranked from 1, ties to the smaller id.

    ``found`` has ``group`` (of the asking vector), ``ids`` (of an answering vector) and ``score``,
    possibly more than once; ``queries`` has ``id`` and ``group``.
    """
    by_score = Window.partitionBy("group").orderBy(F.desc("score"), "vec_id")
    # The same pair may come from several tasks, with scores that differ in the last bit.
    pairs = found.select("group", F.explode("ids").alias("vec_id"), "score")
    answers = pairs.groupBy("group", "vec_id").agg(F.max("score").alias("score"))
    # One more than asked for: a query is no answer to itself.
    best = answers.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
    own = queries.join(best, "group").where(F.col("id") != F.col("vec_id"))
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("place")))
    return ranked.where(F.col("rank") <= k).select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
