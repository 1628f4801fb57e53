"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned unmarked,
    so the join falls back to a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df



def hot_keys(df: DataFrame, key: str, share: float = 0.01, limit: int = 1000) -> list:
    """Values of ``key`` that hold at least ``share`` of the rows (at most ``limit`` of
    them, so the list sent to the driver is bounded). One aggregation, combined map-side."""
    total = df.count()
    if total == 0:
        return []
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    rows = counts.where(F.col("__n") >= F.lit(max(1, int(total * share)))).orderBy(F.desc("__n")).limit(limit)
    return [r[0] for r in rows.collect()]


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, salts: int = 32, share: float = 0.01
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` with hot keys spread over ``salts`` tasks.

    Rows of a hot key on the left get a salt from a hash of ``spread_by`` (deterministic,
    so a re-run task gets the same rows); only the right-side rows of hot keys are
    repeated once per salt. Rows with a NULL key, which never match, are spread the
    same way. Other keys join as usual with salt 0.
    """
    hot = hot_keys(left, key, share)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    spread = is_hot | F.col(key).isNull()
    salted_left = left.withColumn(
        "__salt", F.when(spread, F.pmod(F.hash(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0))
    )
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("__salt", F.explode(copies))
    return salted_left.join(salted_right, [key, "__salt"], "left").drop("__salt")
