"""Load a folder of JSON Lines order exports and merge the customers found into the dimension.

The folder holds one sub-folder ``exported_at=<time>/file_name=<name>`` per delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.dimensions import DimensionSpec, merge_partial_images
from keelson.operators.ranking import best_per_group
from keelson.plans.documents import normalize_documents
from keelson.sources import order_feed
from keelson.sources.tables import write_table

# The exports know a customer's name and e-mail, not the city.
DATED = DimensionSpec(effective="seen_on")


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line under ``folder`` with its file and export time, parsed (see :func:`order_feed.parse_feed`)."""
    schema = "line string, exported_at string, file_name string"
    lines = spark.read.schema(schema).format("text").option("lineSep", "\n").load(folder)
    return order_feed.parse_feed(lines.withColumn("exported_at", F.col("exported_at").cast("timestamp_ntz")), carry=("file_name", "exported_at"))


def customer_images(orders: DataFrame) -> DataFrame:
    """The newest name and e-mail of every customer whose id is ``C`` and digits; of equally new ones the smaller, NULL last."""
    digits = F.regexp_extract("customer.customer_id", r"^C([0-9]+)$", 1)
    images = orders.select(
        F.when(digits != "", digits.try_cast("bigint")).alias("customer_id"), "customer.name", "customer.email", "exported_at"
    ).where("customer_id IS NOT NULL")
    newest = [F.desc("exported_at"), F.col("name").asc_nulls_last(), F.col("email").asc_nulls_last()]
    return best_per_group(images, ["customer_id"], newest).withColumn("seen_on", F.to_date("exported_at")).drop("exported_at")


def load_order_files(spark: SparkSession, folder: str, dimension: DataFrame, output_root: str) -> DataFrame:
    """Load the order files under ``folder``; returns the next state of ``dimension``, whose dates are of type DATE.

    Writes the tables ``customers``, ``orders``, ``order_items``, ``quarantine`` (rejected lines with their reason) and ``dimension``
    under ``output_root``. With that state as ``dimension``, loading the same folder again changes nothing.
    """
    parsed = read_order_files(spark, folder)
    reason = order_feed.rejection_reason(F.col("line")).alias("reason")
    write_table(parsed.where("NOT __ok").select("file_name", "exported_at", F.col("line").alias("raw_text"), reason), f"{output_root}/quarantine")
    accepted = order_feed.accepted_orders(parsed, carry=("exported_at",))
    orders = spark.read.parquet(write_table(accepted, f"{output_root}/accepted"))
    normalize_documents(orders, output_root)
    merged = merge_partial_images(dimension, customer_images(orders), DATED)
    return spark.read.parquet(write_table(merged, f"{output_root}/dimension"))
