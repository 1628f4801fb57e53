"""The best rows of each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(df: DataFrame, group: list[str], order: list[Column], k: int = 1, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group in ``order``; NULLs in ``group`` form groups too.

    ``rank`` names a column for the place of each row, counted from 1. Rows beyond ``k`` are dropped in each task before the
    shuffle, so a group that holds most rows sends no more than ``k`` of them from each task.
    """
    place = rank or "__place"
    ranked = df.withColumn(place, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(place) <= k)
    return ranked if rank else ranked.drop(place)
