"""Declared schemas of the project's tables, readers and writers.

Tables are read under a declared schema (no inference), so a producer that changes
a column type fails the read instead of silently changing results. Parquet keeps
the scan columnar: filters and column pruning reach the file reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMER_DIM = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("is_current", T.StringType()),
    ]
)

CUSTOMER_UPDATES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("update_date", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
    ]
)

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())

ORDER_DOCS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer", _TEXT_MAP),
        T.StructField("items", T.ArrayType(_TEXT_MAP)),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TOLL_CROSSINGS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("vehicle_no", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("crossing_time", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TOLL_TARIFF = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("full_toll", T.IntegerType()),
        T.StructField("repeat_toll", T.IntegerType()),
    ]
)

NAME_ENVELOPES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "customer_dim": CUSTOMER_DIM,
    "customer_updates": CUSTOMER_UPDATES,
    "order_docs": ORDER_DOCS,
    "order_feed": ORDER_FEED,
    "toll_crossings": TOLL_CROSSINGS,
    "toll_tariff": TOLL_TARIFF,
    "name_envelopes": NAME_ENVELOPES,
    "events": EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables under its declared schema."""
    return scan_declared(spark, table_path(tables_dir, name), SCHEMAS[name])


def scan_declared(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Load rows under a declared schema; text formats fail fast on malformed records."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    return reader.options(**options).load(path)


def scan_inferred(
    spark: SparkSession, path: str, names: list[str] | None = None, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Load rows with types taken from the files (Parquet footer, or CSV inference)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("inferSchema", "true")
    df = reader.options(**options).load(path)
    return df.toDF(*names) if names else df


def scan_documents(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load nested documents from JSON Lines; objects become structs unless a schema says maps.

    Declare maps when keys may differ only in case: inferred structs cannot hold both. A line that is not a
    JSON object stops the load.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a whole result to ``path``; the default refuses to overwrite anything."""
    df.write.format(fmt).mode(mode).save(path)
    return path
