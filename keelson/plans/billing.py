"""Bill any event log with the repeat discount of the toll tariff's rules.

The caller names the log's columns, the prices of each class and how long a repeat stays cheaper.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.pricing import REPEAT_WINDOW, EventColumns, price_events
from keelson.operators.ranking import best_per_group
from keelson.sources.tables import read_table, write_table
from keelson.workspace import run_folder

WEB_EVENTS = EventColumns(
    entity="user_id", time="ts", kind="event_type", ties=("event_id", "event_type"), previous="previous_ts", date="event_date", amount="charge"
)
# Full and repeat price of each type of event.
WEB_PRICES = {"view": (0, 0), "click": (40, 20), "signup": (70, 30), "purchase": (80, 40)}


def daily_bills(events: DataFrame, tariff: DataFrame, columns: EventColumns, repeat_window: _dt.timedelta = REPEAT_WINDOW) -> DataFrame:
    """Per day: events, the sum of their charges, and the entity that is charged most with its charge.

    Events of a class that ``tariff`` (class, full price, repeat price) lacks count but cost nothing. Events without a time are left out. Of
    equally charged entities the smaller one counts, NULL last.
    """
    charged = price_events(events, tariff, columns, repeat_window).where(F.col(columns.date).isNotNull())
    payers = charged.groupBy(F.col(columns.date).alias("event_date"), F.col(columns.entity).alias("top_payer")).agg(
        F.count(F.lit(1)).alias("n_events"), F.coalesce(F.sum(columns.amount), F.lit(0)).cast("bigint").alias("top_charge")
    )
    days = payers.groupBy("event_date").agg(F.sum("n_events").alias("n_events"), F.sum("top_charge").alias("total_charge"))
    top = best_per_group(payers, ["event_date"], [F.desc("top_charge"), F.col("top_payer").asc_nulls_last()])
    return days.join(top.drop("n_events"), "event_date")


def event_log_billing_job(
    spark: SparkSession,
    tables_dir: str,
    columns: EventColumns = WEB_EVENTS,
    prices: dict[str, tuple[int, int]] = WEB_PRICES,
    repeat_window: _dt.timedelta = REPEAT_WINDOW,
) -> DataFrame:
    """Price the ``events`` table, where re-sent events count once, and write each day's total and top payer."""
    once = [columns.entity, columns.time, columns.kind, *columns.ties]
    events = read_table(spark, tables_dir, "events").dropDuplicates(list(dict.fromkeys(once)))
    tariff = spark.createDataFrame([(kind, *price) for kind, price in prices.items()], "kind string, full int, repeated int")
    bills = daily_bills(events, tariff, columns, repeat_window).withColumnRenamed("top_payer", "top_user")
    return spark.read.parquet(write_table(bills, f"{run_folder(spark, 'event_log_billing')}/days"))
