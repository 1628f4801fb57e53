"""Sales by the city where the customer lived when ordering, so that a later move leaves past sales alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.times import parse_iso_date
from keelson.operators import documents as docs_ops
from keelson.operators.common import skew_safe_left_join
from keelson.operators.ranking import best_per_group
from keelson.sources.tables import write_table


def versions_on(days: DataFrame, versions: DataFrame, day: str, precedence: list[Column]) -> DataFrame:
    """The version that holds on each of ``days`` (``customer_id`` and ``day``); days without one are left out.

    A version holds from ``start_date`` to the day before ``end_date``, compared as ISO text. Where several do, the first by
    ``precedence`` counts. Days and versions are made distinct first, so what meets for one customer is bounded by
    the calendar, however many orders or copies of versions there are.
    """
    held = days.distinct().join(versions.distinct(), "customer_id").where((F.col("start_date") <= F.col(day)) & (F.col(day) < F.col("end_date")))
    return best_per_group(held, ["customer_id", day], precedence)


def sales_by_past_city(docs: DataFrame, dimension: DataFrame, output_root: str) -> DataFrame:
    """Orders and sales for each month and city, by the customer version that held on the order date.

    Writes ``orders`` with one row per document, which names the version found, and ``cities`` with the report. An order without a valid date,
    a customer or a version has no city; its sales still count.
    """
    spark = docs.sparkSession
    orders = docs.select(
        "order_id",
        F.when(parse_iso_date(F.col("order_date")).isNotNull(), F.col("order_date")).alias("order_date"),
        docs_ops.nested_field(docs, "customer", "customer_id").cast("string").alias("customer_id"),
        docs_ops.order_value(docs).alias("revenue"),
    )
    versions = dimension.select(F.concat(F.lit("C"), F.col("customer_id").cast("string")).alias("customer_id"), "start_date", "end_date", "city")
    precedence = [F.col("start_date").desc(), F.col("city").asc_nulls_last()]
    found = versions_on(orders.select("customer_id", "order_date"), versions, "order_date", precedence)
    # One account can place a large share of a day's orders: its rows are spread by order id.
    place = F.concat_ws("/", "order_date", "customer_id")
    linked = skew_safe_left_join(
        orders.withColumn("__place", F.when(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull(), place)),
        found.select(place.alias("__place"), F.col("start_date").alias("version_start"), "city"),
        "__place",
        spread_by="order_id",
    )
    written = spark.read.parquet(write_table(linked.drop("__place"), f"{output_root}/orders"))
    cities = written.groupBy(F.trunc(parse_iso_date(F.col("order_date")), "month").alias("month"), "city").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("version_start").isNull()).alias("n_unmatched"), F.sum("revenue").alias("revenue")
    )
    return spark.read.parquet(write_table(cities, f"{output_root}/cities"))
