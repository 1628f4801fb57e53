"""Toll crossing jobs and reports over the ``toll_crossings`` and ``toll_tariff`` tables.

Each public function takes ``(spark, tables_dir)`` plus optional parameters and returns
a DataFrame. Jobs that deliver tables write them under a fresh run folder in the
shared work area and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.times import truncate_to_hour
from keelson.operators import pricing
from keelson.operators.common import broadcast_if_small, skew_safe_left_join
from keelson.operators.ledger import TollLedger
from keelson.operators.sequences import previous_in_sequence, running_total
from keelson.sources.tables import read_table, write_table
from keelson.workspace import ensure_checkpoint_dir, list_folders, run_folder


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "toll_crossings")


def _tariff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "toll_tariff")


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.dedupe_crossings(pricing.type_crossings(_raw(spark, tables_dir)))


def _charged(spark: SparkSession, tables_dir: str, keep_tariff: bool = False) -> DataFrame:
    return pricing.priced_crossings(_raw(spark, tables_dir), _tariff(spark, tables_dir), keep_tariff=keep_tariff)


def crossings_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings under the declared schema with parsed times; unreadable times are
    written to a quarantine table."""
    typed = pricing.type_crossings(_raw(spark, tables_dir))
    write_table(typed.where("bad_time"), f"{run_folder(spark, 'crossings_typed')}/quarantine")
    return typed.select("txn_id", "vehicle_no", "vehicle_type", "crossing_time", "received_at", "bad_time")


def crossings_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction: the first copy received, with the number of copies."""
    return _deduped(spark, tables_dir).select(
        "txn_id", "vehicle_no", "vehicle_type", "crossing_time", "received_at", "n_copies"
    )


def crossing_previous_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crossing with the time of the same vehicle's previous crossing."""
    prev = pricing.with_previous_crossing(_deduped(spark, tables_dir))
    return prev.select("txn_id", "vehicle_no", "crossing_time", "prev_crossing_time")


def crossing_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crossing with its repeat flag and charge."""
    return _charged(spark, tables_dir).select(
        "txn_id", "vehicle_no", "vehicle_type", "crossing_time", "crossing_date", "is_repeat", "toll_amount"
    )


def daily_toll_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price every crossing and write the daily totals, ordered by date."""
    totals = pricing.daily_totals(_charged(spark, tables_dir))
    # One row per day: a single sorted file, without a range-partitioning pass.
    ordered = totals.coalesce(1).sortWithinPartitions("crossing_date")
    out = write_table(ordered, f"{run_folder(spark, 'daily_toll_revenue')}/daily_totals")
    return spark.read.parquet(out).orderBy("crossing_date")


def daily_close_restatement_job(
    spark: SparkSession, tables_dir: str, close_after: _dt.timedelta = _dt.timedelta(hours=6)
) -> DataFrame:
    """Compare each day's revenue as known at its close with the final figure, to book late crossings as adjustments."""
    restated = pricing.daily_close_restatement(_deduped(spark, tables_dir), _tariff(spark, tables_dir), close_after)
    return spark.read.parquet(write_table(restated, f"{run_folder(spark, 'daily_close_restatement')}/days"))


def post_weekly_deliveries(ledger: TollLedger, crossings: DataFrame, tariff: DataFrame) -> None:
    """Post raw crossings week by week, from Monday to Sunday, in the order in which they were received.

    Called again, with the same or more crossings, it posts only the weeks that the ledger lacks. Those are first written
    to a run folder by week, so ``crossings`` are read once however many weeks there are.
    """
    typed = pricing.type_crossings(crossings).drop("bad_time")
    week = F.trunc(F.to_date("received_at"), "week")
    lacking = typed.where(~F.coalesce(week.isin(list(ledger.postings())), F.lit(False)))
    deliveries = f"{run_folder(ledger.spark, 'toll_deliveries')}/weeks"
    lacking.withColumn("week_start", week).write.partitionBy("week_start").parquet(deliveries)
    for name in list_folders(ledger.spark, deliveries):
        delivery = ledger.spark.read.schema(typed.schema).parquet(f"{deliveries}/{name}")
        ledger.post(_dt.date.fromisoformat(name.removeprefix("week_start=")), delivery, tariff)


def toll_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book every weekly delivery in a ledger, with corrections for earlier crossings that late ones turn into repeats."""
    ensure_checkpoint_dir(spark)
    ledger = TollLedger(spark, f"{run_folder(spark, 'toll_ledger')}/postings")
    post_weekly_deliveries(ledger, _raw(spark, tables_dir), _tariff(spark, tables_dir))
    return ledger.daily()


def daily_revenue_range(
    spark: SparkSession, tables_dir: str, from_date: str = "2026-03-10", to_date: str = "2026-03-16"
) -> DataFrame:
    """Daily totals for ``[from_date, to_date]`` only.

    Only crossings from ``repeat window`` before the range are priced as context, which
    is enough: an earlier previous crossing cannot make a crossing in the range a repeat.
    """
    start = _dt.datetime.fromisoformat(from_date)
    end = _dt.datetime.fromisoformat(to_date) + _dt.timedelta(days=1)
    context_start = start - pricing.REPEAT_WINDOW
    # Text literals keep the bounds zone-free (a datetime literal would pass through
    # the session time zone).
    crossings = _deduped(spark, tables_dir).where(
        (F.col("crossing_time") >= F.lit(context_start.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col("crossing_time") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    charged = pricing.charge_crossings(pricing.with_previous_crossing(crossings), _tariff(spark, tables_dir))
    in_range = charged.where(F.col("crossing_date").between(F.lit(start.date()), F.lit(end.date() - _dt.timedelta(days=1))))
    return pricing.daily_totals(in_range)


def revenue_by_day_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily crossings, repeats and revenue per vehicle class."""
    return _charged(spark, tables_dir).groupBy("crossing_date", "vehicle_type").agg(
        F.count(F.lit(1)).alias("n_crossings"),
        F.count_if("is_repeat").alias("n_repeats"),
        F.sum("toll_amount").cast("bigint").alias("total_toll"),
    )


def vehicle_daily_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day: crossings, repeats, unpriced crossings and total charged."""
    return _charged(spark, tables_dir).groupBy("vehicle_no", "crossing_date").agg(
        F.count(F.lit(1)).alias("n_crossings"),
        F.count_if("is_repeat").alias("n_repeats"),
        F.count_if(F.col("toll_amount").isNull()).alias("n_unpriced"),
        F.sum("toll_amount").cast("bigint").alias("total_toll"),
    )


def vehicle_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per vehicle: free, discounted, full and unpriced crossings and the amount due."""
    charged = _charged(spark, tables_dir).where(F.col("vehicle_no").isNotNull() & F.col("crossing_date").isNotNull())
    paid = F.col("toll_amount") > 0
    return charged.groupBy("vehicle_no", F.trunc("crossing_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_crossings"),
        F.count_if(F.col("toll_amount") == 0).alias("n_free"),
        F.count_if(F.col("is_repeat") & paid).alias("n_discounted"),
        F.count_if(~F.col("is_repeat") & paid).alias("n_full"),
        F.count_if(F.col("toll_amount").isNull()).alias("n_unpriced"),
        F.coalesce(F.sum("toll_amount"), F.lit(0)).cast("bigint").alias("amount_due"),
    )


def repeat_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many charged crossings got the repeat discount and what it cost."""
    charged = _charged(spark, tables_dir, keep_tariff=True).where(
        F.col("crossing_date").isNotNull() & (F.col("toll_amount") > 0)
    )
    return (
        charged.groupBy("crossing_date")
        .agg(
            F.count(F.lit(1)).alias("n_priced"),
            F.count_if("is_repeat").alias("n_repeats"),
            F.coalesce(
                F.sum(F.when(F.col("is_repeat"), F.col("full_toll") - F.col("repeat_toll"))), F.lit(0)
            ).cast("bigint").alias("discount_given"),
        )
        .withColumn("repeat_share", F.col("n_repeats") / F.col("n_priced"))
    )


def unpriced_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings that cannot be charged, with the reason; written to a quarantine table."""
    out = (
        _charged(spark, tables_dir)
        .where(F.col("toll_amount").isNull())
        .select(
            "txn_id",
            "vehicle_no",
            "vehicle_type",
            "crossing_time",
            F.when(F.col("vehicle_type").isNull(), "null_class").otherwise("unknown_class").alias("reason"),
        )
    )
    path = write_table(out, f"{run_folder(spark, 'unpriced_crossings')}/quarantine")
    return spark.read.parquet(path)


def vehicle_trip_sessions(
    spark: SparkSession, tables_dir: str, gap: _dt.timedelta = pricing.REPEAT_WINDOW
) -> DataFrame:
    """Split each vehicle's crossings into trips separated by more than ``gap``."""
    crossings = _deduped(spark, tables_dir).where(
        F.col("vehicle_no").isNotNull() & F.col("crossing_time").isNotNull()
    )
    prev = previous_in_sequence(crossings, ["vehicle_no"], "crossing_time", "txn_id", "__prev")
    starts = prev.withColumn(
        "__start",
        F.when(
            F.col("__prev").isNull()
            | (F.col("crossing_time") > F.col("__prev") + F.make_dt_interval(secs=F.lit(gap.total_seconds()))),
            1,
        ).otherwise(0),
    )
    numbered = running_total(starts, ["vehicle_no"], "crossing_time", "txn_id", "__start", "trip_no")
    first = F.min(F.struct("crossing_time", "txn_id"))
    return numbered.groupBy("vehicle_no", F.col("trip_no").cast("int").alias("trip_no")).agg(
        first["crossing_time"].alias("trip_start"),
        F.max("crossing_time").alias("trip_end"),
        F.count(F.lit(1)).alias("n_crossings"),
        first["txn_id"].alias("first_txn_id"),
    )


def hourly_crossing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings and distinct plates per clock hour."""
    crossings = _deduped(spark, tables_dir).where(F.col("crossing_time").isNotNull())
    return crossings.groupBy(truncate_to_hour(F.col("crossing_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_crossings"), F.count_distinct("vehicle_no").alias("n_vehicles")
    )


def plate_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates recorded with more than one vehicle class."""
    crossings = _deduped(spark, tables_dir).where(
        F.col("vehicle_no").isNotNull() & F.col("vehicle_type").isNotNull()
    )
    # Pre-aggregate to one row per (plate, class) so a hot plate is reduced map-side.
    per_class = crossings.groupBy("vehicle_no", "vehicle_type").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_class.groupBy("vehicle_no")
        .agg(
            F.count(F.lit(1)).alias("n_types"),
            F.sort_array(F.collect_list("vehicle_type")).alias("types"),
            F.sum("n").alias("n_crossings"),
        )
        .where(F.col("n_types") >= 2)
    )


def frequent_vehicles_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` plates with the most crossings, ties to the smaller plate."""
    counts = (
        _deduped(spark, tables_dir)
        .where(F.col("vehicle_no").isNotNull())
        .groupBy("vehicle_no")
        .agg(F.count(F.lit(1)).alias("n_crossings"))
    )
    top = counts.orderBy(F.desc("n_crossings"), F.asc("vehicle_no")).limit(k)
    rank = Window.orderBy(F.desc("n_crossings"), F.asc("vehicle_no"))
    return top.select(F.row_number().over(rank).cast("int").alias("rnk"), "vehicle_no", "n_crossings")


def approx_distinct_vehicles_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct plates per day from HyperLogLog++ sketches; copies need
    no de-duplication because they do not change a distinct count."""
    typed = pricing.type_crossings(_raw(spark, tables_dir)).where(
        F.col("crossing_time").isNotNull() & F.col("vehicle_no").isNotNull()
    )
    return typed.groupBy(F.to_date("crossing_time").alias("crossing_date")).agg(
        F.approx_count_distinct("vehicle_no", rsd).alias("approx_vehicles")
    )


def crossing_gap_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of gaps between a vehicle's crossings, per class."""
    prev = pricing.with_previous_crossing(_deduped(spark, tables_dir)).where(
        F.col("crossing_time").isNotNull() & F.col("prev_crossing_time").isNotNull()
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_crossing_time"), F.col("crossing_time")) / F.lit(60_000_000.0)
    q = F.percentile_approx(gap, [0.5, 0.9], accuracy)
    return (
        prev.groupBy("vehicle_type")
        .agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("__q"))
        .select("vehicle_type", "n_gaps", F.col("__q")[0].alias("p50_minutes"), F.col("__q")[1].alias("p90_minutes"))
    )


def late_arrival_report(spark: SparkSession, tables_dir: str, late_after_seconds: int = 86_400) -> DataFrame:
    """Per crossing day: rows, rows received more than a day late and the largest delay."""
    typed = pricing.type_crossings(_raw(spark, tables_dir)).where(F.col("crossing_time").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("crossing_time"), F.col("received_at"))
    delay = F.expr("__micros div 1000000")
    return (
        typed.withColumn("__micros", micros)
        .withColumn("__delay", delay)
        .groupBy(F.to_date("crossing_time").alias("crossing_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("__delay") > late_after_seconds).alias("n_late"),
            F.max("__delay").cast("bigint").alias("max_delay_seconds"),
        )
    )


def class_imputation_by_plate(spark: SparkSession, tables_dir: str, placeholder: str = "UNREAD") -> DataFrame:
    """Fill a missing or unknown class from the class the plate is most often seen with."""
    crossings = _deduped(spark, tables_dir)
    known = broadcast_if_small(_tariff(spark, tables_dir).select(F.col("vehicle_type").alias("__known")))
    flagged = crossings.join(known, F.col("vehicle_type") == F.col("__known"), "left").withColumn(
        "__is_known", F.col("__known").isNotNull()
    )
    real_plate = F.col("vehicle_no").isNotNull() & (F.col("vehicle_no") != placeholder)
    usual = (
        flagged.where(F.col("__is_known") & real_plate)
        .groupBy("vehicle_no", "vehicle_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("vehicle_no")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("vehicle_type").alias("t")))["t"].alias("imputed_type"))
    )
    # The crossings to fill are a small share of all rows: checkpoint them once, so
    # finding hot plates among them costs no second pass over every crossing.
    ensure_checkpoint_dir(spark)
    unknown = flagged.where(~F.col("__is_known")).select("txn_id", "vehicle_no", "vehicle_type").checkpoint()
    # Placeholder and NULL plates never get a class, so they skip the join; a plate with
    # very many unknown-class crossings is spread over several tasks by transaction id.
    with_plate = skew_safe_left_join(unknown.where(real_plate), usual, "vehicle_no", spread_by="txn_id")
    without_plate = unknown.where(~F.coalesce(real_plate, F.lit(False))).withColumn(
        "imputed_type", F.lit(None).cast("string")
    )
    return with_plate.unionByName(without_plate).select("txn_id", "vehicle_no", "vehicle_type", "imputed_type")


def daily_class_history(charged: DataFrame) -> DataFrame:
    """Crossings and revenue per day and vehicle class (dated crossings only)."""
    return (
        charged.where(F.col("crossing_date").isNotNull())
        .groupBy("vehicle_type", "crossing_date")
        .agg(
            F.count(F.lit(1)).alias("crossings"),
            F.coalesce(F.sum("toll_amount"), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )


def daily_traffic_forecast(
    spark: SparkSession, tables_dir: str, horizon: int = 7, train_until: str | None = None
) -> DataFrame:
    """Forecast crossings and toll revenue per vehicle class for the next ``horizon``
    days, from the daily history (up to ``train_until`` when given)."""
    from keelson.operators.forecast import forecast_daily

    history = daily_class_history(_charged(spark, tables_dir))
    if train_until:
        history = history.where(F.col("crossing_date") <= F.lit(train_until).cast("date"))
    return forecast_daily(history, ["vehicle_type"], "crossing_date", ["crossings", "revenue"], horizon)


def _known_class_crossings(spark: SparkSession, tables_dir: str, placeholder: str = "UNREAD") -> DataFrame:
    crossings = _deduped(spark, tables_dir)
    known = broadcast_if_small(_tariff(spark, tables_dir).select(F.col("vehicle_type").alias("__known")))
    return (
        crossings.join(known, F.col("vehicle_type") == F.col("__known"), "left_semi")
        .where(F.col("vehicle_no").isNotNull() & (F.col("vehicle_no") != placeholder))
    )


def vehicle_class_model(spark: SparkSession, tables_dir: str, placeholder: str = "UNREAD") -> DataFrame:
    """Per plate, the class learned from its crossings with a known class, with the
    model's confidence; used to check or fill declared classes before pricing. Plates
    never seen with a known class get the most common class."""
    from keelson.operators import class_model

    known = _known_class_crossings(spark, tables_dir, placeholder)
    plates = _deduped(spark, tables_dir).where(F.col("vehicle_no") != placeholder)
    return class_model.with_unseen_plates(class_model.fit(known), plates, known)
