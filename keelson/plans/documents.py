"""Order document jobs and reports over ``order_docs``, ``order_feed`` and
``customer_dim``.

Each public function takes ``(spark, tables_dir)`` plus optional parameters and returns
a DataFrame. Aggregations over customers first reduce to one row per
(customer, order), so the marketplace account that places a large share of all orders
is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.numbers import quantity_value, valid_quantity
from keelson.functions.times import is_iso_date
from keelson.operators import documents as docs_ops
from keelson.operators.common import skew_safe_left_join
from keelson.sources import order_feed
from keelson.sources.tables import read_table, write_table
from keelson.workspace import run_folder


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_docs")


def doc_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedded customer of every order document."""
    return docs_ops.doc_customers(_docs(spark, tables_dir))


def doc_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order header of every document with its customer key."""
    return docs_ops.doc_orders(_docs(spark, tables_dir))


def doc_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every document."""
    return docs_ops.doc_order_items(_docs(spark, tables_dir))


def doc_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct embedded customer records, NULL equal to NULL, text compared exactly."""
    return docs_ops.doc_customers(_docs(spark, tables_dir)).distinct()


def doc_customer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose embedded name or e-mail differs between documents."""
    cust = docs_ops.doc_customers(_docs(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    variants = cust.groupBy("customer_id", "customer_name", "customer_email").agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_docs"))
        .where(F.col("n_variants") >= 2)
    )


def doc_customers_missing_from_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document customer keys with no row in the customer dimension."""
    orders = docs_ops.doc_orders(_docs(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    per_customer = (
        orders.select("customer_id", "order_id").distinct().groupBy("customer_id").agg(F.count("order_id").alias("n_orders"))
    )
    dim_keys = (
        read_table(spark, tables_dir, "customer_dim")
        .where(F.col("customer_id").isNotNull())
        .select(F.concat(F.lit("C"), F.col("customer_id").cast("string")).alias("customer_id"))
        .distinct()
    )
    return per_customer.join(dim_keys, "customer_id", "left_anti")


def order_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per document, 0 for a missing list."""
    d = _docs(spark, tables_dir)
    return d.select("order_id", docs_ops.item_count(d).alias("n_items"))


def order_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily documents, usable items, bad items and sales value.

    Items are evaluated inside each document's list with higher-order functions, so
    the documents are never exploded before the aggregation.
    """
    d = _docs(spark, tables_dir)
    good = F.filter("items", docs_ops.usable_item(d))
    # Explicit for a missing list: size(NULL) is -1 when ANSI mode is off.
    n_good = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size(good))
    value = F.aggregate(F.transform(good, docs_ops.item_value(d)), F.lit(0.0), lambda acc, x: acc + x)
    return (
        d.select(
            "order_date",
            n_good.alias("__good"),
            (docs_ops.item_count(d) - n_good).alias("__bad"),
            F.coalesce(value, F.lit(0.0)).alias("__value"),
        )
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("__good").cast("bigint").alias("n_items"),
            F.sum("__value").alias("revenue"),
            F.sum("__bad").cast("bigint").alias("n_bad_items"),
        )
    )


def top_product_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling product of each month by quantity; ties go to the smaller product id."""
    d = _docs(spark, tables_dir).where(is_iso_date(F.col("order_date")))
    items = docs_ops.doc_order_items(d, keys=("order_date",))
    totals = (
        items.where(F.col("product_id").isNotNull() & valid_quantity(F.col("quantity")))
        .groupBy(F.substring("order_date", 1, 7).alias("month"), "product_id")
        .agg(F.sum(quantity_value(F.col("quantity"))).alias("total_quantity"))
    )
    best = F.min(F.struct((-F.col("total_quantity")).alias("neg"), F.col("product_id").alias("p")))
    return totals.groupBy("month").agg(best.alias("__b")).select(
        "month", F.col("__b.p").alias("product_id"), (-F.col("__b.neg")).cast("bigint").alias("total_quantity")
    )


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: distinct orders and first and last valid order dates."""
    orders = docs_ops.doc_orders(_docs(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    valid_date = F.when(is_iso_date(F.col("order_date")), F.col("order_date"))
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.min(valid_date).alias("__first"), F.max(valid_date).alias("__last")
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("__first").alias("first_order_date"),
        F.max("__last").alias("last_order_date"),
    )


def orders_by_current_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per current city of the ordering customer (NULL when unknown)."""
    pairs = docs_ops.doc_orders(_docs(spark, tables_dir)).select("order_id", "customer_id").distinct()
    open_rows = (
        read_table(spark, tables_dir, "customer_dim")
        .where((F.col("is_current") == "Y") & F.col("customer_id").isNotNull())
        .select(F.concat(F.lit("C"), F.col("customer_id").cast("string")).alias("customer_id"), "city")
        .distinct()
    )
    # One account can place a large share of all orders: its rows are spread by order id.
    linked = skew_safe_left_join(pairs, open_rows, "customer_id", spread_by="order_id")
    return linked.select("order_id", "city").distinct().groupBy("city").agg(F.count(F.lit(1)).alias("n_orders"))


def item_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that cannot be used, with their position and first problem; written to a
    quarantine table."""
    d = _docs(spark, tables_dir)
    problem = docs_ops.item_problem(d)
    exploded = d.select("order_id", F.posexplode("items").alias("__pos", "__item"))
    out = exploded.select(
        "order_id", (F.col("__pos") + 1).cast("int").alias("item_no"), problem(F.col("__item")).alias("problem")
    ).where(F.col("problem").isNotNull())
    path = write_table(out, f"{run_folder(spark, 'item_field_quality')}/quarantine")
    return spark.read.parquet(path)


def normalize_documents(docs: DataFrame, output_root: str) -> DataFrame:
    """Write customers, orders and order items from ``docs`` under ``output_root`` and
    return one row per table with the number of rows written, counted during the writes."""
    from pyspark.sql import Observation

    tables = {
        "customers": docs_ops.doc_customers(docs),
        "orders": docs_ops.doc_orders(docs),
        "order_items": docs_ops.doc_order_items(docs),
    }
    counts = {}
    for name, df in tables.items():
        obs = Observation(name)
        write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{output_root}/{name}")
        counts[name] = int(obs.get["n"])
    spark = docs.sparkSession
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def order_docs_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the order documents into three tables and report their row counts."""
    return normalize_documents(_docs(spark, tables_dir), run_folder(spark, "order_docs_normalize"))


def ingest_order_feed(feed: DataFrame, output_root: str) -> DataFrame:
    """Parse feed lines, write rejected lines to ``quarantine`` and append accepted
    orders to ``orders`` under ``output_root``; returns the accepted orders."""
    parsed = order_feed.parse_feed(feed)
    write_table(order_feed.rejected_lines(parsed), f"{output_root}/quarantine", mode="append")
    write_table(order_feed.accepted_orders(parsed), f"{output_root}/orders", mode="append")
    return feed.sparkSession.read.schema(
        order_feed.accepted_orders(parsed).schema
    ).parquet(f"{output_root}/orders")


def order_feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the JSON Lines exports: accepted orders, with bad lines quarantined."""
    return ingest_order_feed(read_table(spark, tables_dir, "order_feed"), run_folder(spark, "order_feed_ingest"))


def latest_images(docs: DataFrame, feed_orders: DataFrame) -> DataFrame:
    """One row per order id with the newest image: any feed image beats the landed
    documents; among feed images the latest export, then the highest line, wins."""
    landed = docs.select(
        "order_id",
        F.lit(0).alias("__prio"),
        F.lit(None).cast("timestamp_ntz").alias("__at"),
        F.lit(None).cast("bigint").alias("__line"),
        F.lit("docs").alias("source"),
        "order_date",
        docs_ops.nested_field(docs, "customer", "customer_id").cast("string").alias("customer_id"),
        docs_ops.item_count(docs).alias("n_items"),
    )
    fed = feed_orders.select(
        "order_id",
        F.lit(1).alias("__prio"),
        F.col("exported_at").alias("__at"),
        F.col("line_no").alias("__line"),
        F.lit("feed").alias("source"),
        "order_date",
        F.col("customer.customer_id").alias("customer_id"),
        docs_ops.item_count(feed_orders).alias("n_items"),
    )
    images = landed.unionByName(fed)
    newest = F.max(F.struct("__prio", "__at", "__line", "source", "order_date", "customer_id", "n_items"))
    return images.groupBy("order_id").agg(newest.alias("__n")).select(
        "order_id", "__n.source", "__n.order_date", "__n.customer_id", "__n.n_items"
    )


def order_docs_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed's order images into the landed collection, written as a new version."""
    parsed = order_feed.parse_feed(read_table(spark, tables_dir, "order_feed"))
    merged = latest_images(_docs(spark, tables_dir), order_feed.accepted_orders(parsed))
    path = write_table(merged, f"{run_folder(spark, 'order_docs_upsert')}/orders")
    return spark.read.parquet(path)



def order_feed_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines per file and reason, to see which exports need fixing."""
    parsed = order_feed.parse_feed(read_table(spark, tables_dir, "order_feed"))
    return order_feed.rejected_lines(parsed).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
