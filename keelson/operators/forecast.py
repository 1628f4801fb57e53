"""Daily series forecasts: one linear trend per series plus a level per weekday.

Both are fitted together by least squares: within each weekday, dates and values are taken
relative to their means, and one slope is fitted to all of these. That needs a handful of
aggregates over the daily history, which is small: one row per series and day. Days
without a row count as zero from a series' first day to the last day of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.workspace import ensure_checkpoint_dir


def forecast_daily(
    history: DataFrame, keys: list[str], date_col: str, values: list[str], horizon: int = 7
) -> DataFrame:
    """Forecast every value column for the ``horizon`` days after the last date of ``history``.

    All series share these days, also one that ended earlier or whose key is NULL.
    Returns ``keys``, ``forecast_date`` and ``forecast_<value>`` (never negative).
    """
    ensure_checkpoint_dir(history.sparkSession)
    # Equal structs match in joins even when a key in them is NULL.
    daily = history.select(
        F.struct(*keys).alias("__series"), F.col(date_col).alias("__day"), *[F.col(v).cast("double") for v in values]
    ).checkpoint()
    last = F.lit(daily.agg(F.max("__day")).first()[0]).cast("date")
    calendar = daily.groupBy("__series").agg(F.min("__day").alias("__first")).select(
        "__series", F.explode(F.sequence("__first", last)).alias("__day")
    )
    days = _with_day_parts(calendar.join(daily, ["__series", "__day"], "left").fillna(0.0, values))
    weekdays = days.groupBy("__series", "__dow").agg(
        F.avg("__t").alias("__mean_t"),
        F.regr_sxx(F.lit(1.0), "__t").alias("__sxx"),
        *[F.avg(v).alias(f"__mean_{v}") for v in values],
        *[F.regr_sxy(v, "__t").alias(f"__sxy_{v}") for v in values],
    )
    slopes = weekdays.groupBy("__series").agg(
        *[F.coalesce(F.try_divide(F.sum(f"__sxy_{v}"), F.sum("__sxx")), F.lit(0.0)).alias(f"__slope_{v}") for v in values]
    )
    overall = days.groupBy("__series").agg(*[F.avg(v).alias(f"__all_{v}") for v in values])
    future = _with_day_parts(
        slopes.join(overall, "__series").withColumn(
            "__day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon)))
        )
    )

    def value(v: str) -> F.Column:
        on_trend = F.col(f"__mean_{v}") + F.col(f"__slope_{v}") * (F.col("__t") - F.col("__mean_t"))
        return F.greatest(F.coalesce(on_trend, F.col(f"__all_{v}")), F.lit(0.0)).alias(f"forecast_{v}")

    # A weekday that a short series has not seen yet gets the series' mean.
    return future.join(weekdays, ["__series", "__dow"], "left").select(
        "__series.*", F.col("__day").alias("forecast_date"), *[value(v) for v in values]
    )


def _with_day_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({"__t": F.unix_date("__day").cast("double"), "__dow": F.dayofweek("__day")})
