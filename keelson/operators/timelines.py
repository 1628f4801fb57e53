"""Rebuild a versioned history from dated images of its entities, whatever order they arrived in.

An image says what an entity looked like from a day on. Sorted by day, equal neighbours form one version, which
lasts until the next one starts, so versions never overlap and leave no gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.dimensions import DimensionSpec
from keelson.operators.ranking import best_per_group


def rebuild_timeline(images: DataFrame, precedence: list[Column], spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """One row per version of every entity in ``images``.

    An image holds the key, the tracked columns, its day in ``spec.start`` and in ``spec.end`` the day on which the entity
    is known to have ended, or NULL. Of the images of one key and day the first by ``precedence`` counts. The end of
    the last image closes the last version; otherwise it stays open.

    Images are first reduced to one per key and day, before and after a shuffle on both, so a history passes on
    at most one row a day, however many copies or updates it has. One more shuffle by key serves all
    comparisons between neighbours.
    """
    daily = best_per_group(images, [spec.key, spec.start], precedence)
    by_day = Window.partitionBy(spec.key).orderBy(spec.start)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*spec.tracked)
    versions = (
        daily.withColumn("__starts", ~values.eqNullSafe(F.lag(values).over(by_day)))
        .withColumn("__end", F.last(spec.end).over(whole))
        .where("__starts")
    )
    end = F.coalesce(F.lead(spec.start).over(by_day), F.col("__end"))
    return versions.withColumn(spec.end, end).select(
        spec.key,
        *spec.tracked,
        spec.start,
        F.coalesce(F.col(spec.end), F.lit(spec.open_end)).alias(spec.end),
        F.when(F.col(spec.end).isNull(), spec.open_flag).otherwise(spec.closed_flag).alias(spec.flag),
    )
