"""Single-step queries over the project's tables, one building block each.

Every function takes ``(spark, tables_dir)`` and shows one operation on its own:
reading, renaming, deriving, filtering, CASE, counting, summing, sorting, limiting,
union, text concatenation, and time and number conversion. The jobs in the other
modules are built from the same steps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.fingerprint import FINGERPRINT_SEPARATOR
from keelson.functions.numbers import text_to_number
from keelson.functions.times import parse_local_time
from keelson.operators.pricing import REPEAT_WINDOW
from keelson.operators.common import broadcast_if_small
from keelson.sources.tables import read_table, scan_inferred, table_path, write_table
from keelson.workspace import run_folder


def scan_inferred_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension read with the types stored in the files and names given by the caller."""
    names = ["customer_id", "name", "city", "email", "start_date", "end_date", "is_current"]
    return scan_inferred(spark, table_path(tables_dir, "customer_dim"), names)


def write_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tariff written to a new folder and read back unchanged."""
    path = write_table(read_table(spark, tables_dir, "toll_tariff"), f"{run_folder(spark, 'write_table')}/tariff")
    return spark.read.parquet(path)


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update rows with columns selected through a frame alias and renamed."""
    u = read_table(spark, tables_dir, "customer_updates").alias("u")
    return u.select(
        F.col("u.customer_id").alias("key"),
        F.col("u.city").alias("new_city"),
        F.col("u.update_date").alias("effective_date"),
    )


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings with a parsed time, its date and a constant source label."""
    raw = read_table(spark, tables_dir, "toll_crossings")
    parsed = parse_local_time(F.col("crossing_time"))
    return raw.select(
        "txn_id", parsed.alias("crossing_ts"), F.to_date(parsed).alias("crossing_date"), F.lit("plaza_feed").alias("source")
    )


def filter_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open dimension rows with a key whose validity is not empty."""
    dim = read_table(spark, tables_dir, "customer_dim")
    return dim.where(
        F.col("customer_id").isNotNull()
        & (F.col("is_current") == "Y")
        & (F.col("start_date") != F.col("end_date"))
        & (F.col("start_date") <= F.lit("9999-12-31"))
    )


def case_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A searched CASE on the vehicle class; the first match wins and no ELSE gives NULL."""
    raw = read_table(spark, tables_dir, "toll_crossings")
    tier = (
        F.when(F.col("vehicle_type") == "motorcycle", "free")
        .when(F.col("vehicle_type").isin("car"), "light")
        .when(F.col("vehicle_type").isin("bus", "truck"), "heavy")
    )
    return raw.select("txn_id", "vehicle_type", tier.alias("tier"))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of crossing rows as delivered."""
    return read_table(spark, tables_dir, "toll_crossings").agg(F.count(F.lit(1)).alias("total_counts"))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full tariff per class summed over crossings, NULLs skipped (a class sum of NULLs is NULL)."""
    raw = read_table(spark, tables_dir, "toll_crossings")
    tariff = read_table(spark, tables_dir, "toll_tariff")
    return (
        raw.join(broadcast_if_small(tariff.select("vehicle_type", "full_toll")), "vehicle_type", "left")
        .groupBy("vehicle_type")
        .agg(F.sum("full_toll").cast("bigint").alias("total_full_toll"))
    )


def order_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tariff sorted by class (ascending, NULLs first)."""
    return read_table(spark, tables_dir, "toll_tariff").orderBy(F.col("vehicle_type").asc_nulls_first())


def first_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` crossings by transaction id, then arrival."""
    return read_table(spark, tables_dir, "toll_crossings").orderBy("txn_id", "received_at").limit(n)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed and open dimension rows and update rows stacked by name, duplicates kept."""
    dim = read_table(spark, tables_dir, "customer_dim")
    ups = read_table(spark, tables_dir, "customer_updates")
    cols = ["customer_id", "name", "city", "email"]
    return (
        dim.where(F.col("is_current") == "N").select(*cols, F.lit("closed").alias("origin"))
        .unionByName(dim.where(F.col("is_current") == "Y").select(*cols, F.lit("open").alias("origin")))
        .unionByName(ups.select(*cols, F.lit("update").alias("origin")))
    )


def concat_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked dimension values joined by the fingerprint separator, NULLs skipped."""
    dim = read_table(spark, tables_dir, "customer_dim")
    return dim.select("customer_id", F.concat_ws(FINGERPRINT_SEPARATOR, "name", "city", "email").alias("tracked_text"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossing time text read as a local time (NULL when unreadable)."""
    raw = read_table(spark, tables_dir, "toll_crossings")
    return raw.select("txn_id", "crossing_time", parse_local_time(F.col("crossing_time")).alias("crossing_ts"))


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date of every readable crossing time."""
    raw = read_table(spark, tables_dir, "toll_crossings")
    return raw.select("txn_id", F.to_date(parse_local_time(F.col("crossing_time"))).alias("crossing_date"))


def add_interval(spark: SparkSession, tables_dir: str, delta: _dt.timedelta = REPEAT_WINDOW) -> DataFrame:
    """End of the repeat window (crossing time plus four hours) of every crossing."""
    raw = read_table(spark, tables_dir, "toll_crossings")
    ts = parse_local_time(F.col("crossing_time"))
    return raw.select("txn_id", (ts + F.make_dt_interval(secs=F.lit(delta.total_seconds()))).alias("window_end"))


def text_to_number_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded name counts read as numbers (a non-number fails the query)."""
    from keelson.plans.names import loaded_rows

    rows = loaded_rows(read_table(spark, tables_dir, "name_envelopes"))
    return rows.select("path", "sid", "count", text_to_number(F.col("count")).alias("count_value"))
