"""Load a folder of Base64 JSON exports under the columns that the files themselves name.

Files may hold different tables: the loaded table has one text column for every name in
any accepted header. Only the distinct header names reach the driver, which needs them as
the table's schema; the files are read, decoded and checked by the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources import envelopes as env
from keelson.sources.tables import write_table
from keelson.workspace import ensure_checkpoint_dir

SOURCE = "source_file"


def table_columns(names: Iterable[str]) -> dict[str, str]:
    """A table column for each header name, as ``{column: name}``.

    A column carries its header name; a number is added where the name is empty, is
    ``source_file`` or differs from an earlier one only in case.
    """
    columns: dict[str, str] = {}
    used = {SOURCE}
    for name in sorted(names):
        column, n = name, 1
        while not column or column.lower() in used:
            n += 1
            column = f"{name}_{n}"
        used.add(column.lower())
        columns[column] = name
    return columns


def load_export_folder(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Load every file under ``folder`` and return a profile of the loaded columns.

    Writes three tables under ``output_root``: ``quarantine`` (rejected files with their
    reason), ``rows`` (``source_file`` and one text column per header name, NULL where a
    file lacks it) and ``columns`` (the profile). The profile has one row per header name:
    accepted files that have it, their rows, and the number, distinct number, smallest and
    largest (by code point) of its non-NULL cells.
    """
    ensure_checkpoint_dir(spark)
    files = env.parse(env.decode(env.read_folder(spark, folder))).drop("json_text").checkpoint()
    write_table(env.quarantine(files), f"{output_root}/quarantine")
    headers = (
        files.where("status = 'ok'")
        .select("n_records", F.explode("header").alias("column_name"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_records").alias("n_rows"))
    )
    columns = table_columns(row["column_name"] for row in headers.select("column_name").collect())
    rows = env.rows_of(files.withColumnRenamed("path", SOURCE), columns, keys=(SOURCE,))
    loaded = spark.read.parquet(write_table(rows, f"{output_root}/rows"))
    profile = headers.join(_cell_profile(loaded, columns), "column_name", "left").fillna(0, ["n_filled", "n_distinct"])
    return spark.read.parquet(write_table(profile, f"{output_root}/columns"))


def _quoted(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _cell_profile(loaded: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Counts and extremes of each column's cells. Equal cells are counted together first,
    so a column with one frequent value, or with many values, spreads over the tasks."""
    cells = [F.struct(F.lit(name).alias("column_name"), _quoted(column).alias("cell")) for column, name in columns.items()]
    typed = F.array(*cells).cast("array<struct<column_name:string,cell:string>>")
    return (
        loaded.select(F.inline(typed))
        .where("cell IS NOT NULL")
        .groupBy("column_name", "cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_filled"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min("cell").alias("min_value"),
            F.max("cell").alias("max_value"),
        )
    )
