"""Name-count export jobs and rankings over the ``name_envelopes`` table.

Each public function takes ``(spark, tables_dir)`` plus optional parameters and returns
a DataFrame. Every ranking reads the rows that the ingest job loads: the newest
delivery of each path, accepted files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.numbers import text_to_number
from keelson.operators.frequent import frequent_items
from keelson.operators.ranking import best_per_group
from keelson.operators.sequences import position_in_groups
from keelson.sources import envelopes as env
from keelson.sources.tables import read_table, write_table
from keelson.workspace import ensure_checkpoint_dir, run_folder


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_envelopes")


def loaded_rows(envelopes: DataFrame) -> DataFrame:
    """Rows of the newest delivery of every path whose file passes all checks."""
    return env.rows_of(env.parse(env.decode(env.latest_deliveries(envelopes))))


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_rows(_envelopes(spark, tables_dir))


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded JSON text and size of every delivered file."""
    return env.decode(_envelopes(spark, tables_dir)).select("path", "modified_at", "n_bytes", "json_text")


def envelope_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per delivery: records held, first failing check, superseded."""
    status = env.delivery_status(_envelopes(spark, tables_dir))
    return status.select("path", "modified_at", "n_records", "status", "superseded")


def envelope_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered column names of every delivery that has a header list."""
    return env.header_columns(env.delivery_status(_envelopes(spark, tables_dir)))


def envelope_header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts, how many deliveries use each and whether the names are
    the usual set."""
    cols = envelope_columns(spark, tables_dir)
    per_file = cols.groupBy("path", "modified_at").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "name"))), lambda s: s["name"]).alias("columns")
    )
    usual = F.array_sort(F.array(*[F.lit(n) for n in env.USUAL_HEADER]))
    return (
        per_file.groupBy("columns")
        .agg(F.count(F.lit(1)).alias("n_files"))
        .withColumn(
            "same_set_as_usual",
            F.coalesce(F.array_sort(F.array_distinct("columns")) == usual, F.lit(False)),
        )
    )


def ingest_envelopes(envelopes: DataFrame, output_root: str, on_reject: str = "quarantine") -> DataFrame:
    """Load the newest delivery of every path: rejected files go to ``quarantine`` with
    their reason, accepted rows to ``rows``. Returns the loaded rows.

    With ``on_reject="fail"`` any rejected file stops the load before anything is
    written, and the error names up to 20 of them with their reasons.
    """
    if on_reject not in ("quarantine", "fail"):
        raise ValueError("on_reject must be 'quarantine' or 'fail'")
    # Decode and parse once into a checkpoint: both outputs read it, and a filter on the
    # status cannot be pushed under the parse and re-run it once per use.
    ensure_checkpoint_dir(envelopes.sparkSession)
    parsed = env.parse(env.decode(env.latest_deliveries(envelopes))).drop("json_text").checkpoint()
    if on_reject == "fail":
        rejected = env.quarantine(parsed).limit(20).collect()
        if rejected:
            listed = ", ".join(f"{r['path']} ({r['reason']})" for r in rejected)
            raise ValueError(f"rejected export files: {listed}")
    write_table(env.quarantine(parsed), f"{output_root}/quarantine")
    path = write_table(env.rows_of(parsed), f"{output_root}/rows")
    return envelopes.sparkSession.read.parquet(path)


def name_envelope_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode, validate and load the name-count exports as a table of text columns."""
    return ingest_envelopes(_envelopes(spark, tables_dir), run_folder(spark, "name_envelope_ingest"))


def envelope_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows the ingest job loads."""
    return _rows(spark, tables_dir).agg(F.count(F.lit(1)).alias("total_counts"))


def envelope_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` loaded rows by (sid, path), NULL sid first."""
    return _rows(spark, tables_dir).orderBy(F.col("sid").asc_nulls_first(), F.col("path").asc_nulls_first()).limit(n)


def name_totals(rows: DataFrame) -> DataFrame:
    """Sum of counts per (year, first name), exact text; a non-numeric count fails."""
    return rows.groupBy("year", F.col("first_name").alias("name")).agg(
        F.sum(text_to_number(F.col("count"))).alias("total_counts")
    )


def name_totals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per year and first name, pooling counties and sexes."""
    return name_totals(_rows(spark, tables_dir))


def _by_total() -> list:
    return [F.col("total_counts").desc_nulls_last(), F.col("name").asc_nulls_first()]


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (year, name) total with its rank, computed from a global sort so that a
    year with very many names is spread over many tasks."""
    return position_in_groups(name_totals(_rows(spark, tables_dir)), ["year"], _by_total()).select(
        "year", "name", "total_counts", F.col("rnk").cast("int").alias("rnk")
    )


def _top(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best names of each year."""
    return best_per_group(name_totals(rows), ["year"], _by_total(), k, rank="rnk")


def name_rank_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name ranked within its year by total count, ties to the smaller name."""
    return _ranked(spark, tables_dir)


def top_k_names_per_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most popular names of each year."""
    return _top(_rows(spark, tables_dir), k)


def top_name_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most popular first name of each year, written ordered by year together with the
    number of loaded rows."""
    # The rows are counted while the winners are written, so the exports are decoded once.
    loaded = Observation("loaded")
    rows = _rows(spark, tables_dir).observe(loaded, F.count(F.lit(1)).alias("total_counts"))
    out = run_folder(spark, "top_name_per_year")
    # One row per year: a single sorted file, without a range-partitioning pass.
    path = write_table(_top(rows, 1).select("year", "name").coalesce(1).sortWithinPartitions("year"), f"{out}/winners")
    write_table(spark.createDataFrame([(int(loaded.get["total_counts"]),)], "total_counts bigint").coalesce(1), f"{out}/row_count")
    return spark.read.parquet(path).orderBy("year")


def name_counts_by_county_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals broken down by county and sex."""
    return _rows(spark, tables_dir).groupBy("year", "county", "sex").agg(
        F.sum(text_to_number(F.col("count"))).alias("total_counts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("first_name").alias("n_names"),
    )


def name_popularity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's total and rank next to its previous year's.

    One window per name over its years (a name has one row per year): the previous
    row counts only when its year is exactly one less.
    """
    ranked = _ranked(spark, tables_dir).where(F.col("year").rlike(r"^[0-9]+$"))
    y = F.col("year").cast("decimal(38,0)")
    by_year = Window.partitionBy("name").orderBy(y)
    follows = F.lag(y).over(by_year) == y - 1
    return ranked.select(
        "name",
        "year",
        "total_counts",
        "rnk",
        F.when(follows, F.lag("total_counts").over(by_year)).alias("prev_total"),
        F.when(follows, F.lag("rnk").over(by_year)).alias("prev_rnk"),
    ).withColumn("delta", F.col("total_counts") - F.col("prev_total"))


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in case or surrounding white space."""
    rows = _rows(spark, tables_dir).where(F.col("first_name").isNotNull())
    normalized = F.upper(F.regexp_replace("first_name", r"^\s+|\s+$", ""))
    spellings = rows.groupBy(normalized.alias("normalized"), "first_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("first_name")).alias("variants"),
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("__k"),
        )
        .where("__k >= 2")
        .drop("__k")
    )


def approx_top_names(spark: SparkSession, tables_dir: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Names that hold at least ``share`` of all counts, from one pass over the exports.

    Totals are at most ``error`` of all counts too low; names below ``share - error`` are never listed.
    """
    rows = _rows(spark, tables_dir).select("first_name", F.col("count").try_cast("double").alias("n"))
    return frequent_items(rows, "first_name", "n", share, error).select(F.col("item").alias("name"), F.col("weight").alias("est_total"))
