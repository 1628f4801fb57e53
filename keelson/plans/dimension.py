"""Customer dimension jobs and checks over ``customer_dim`` and ``customer_updates``.

Each public function takes ``(spark, tables_dir)`` plus optional parameters and returns
a DataFrame; jobs that deliver tables write them to fresh folders and never over
their input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.times import is_iso_date
from keelson.operators import dimensions as dims
from keelson.operators.components import connected_components
from keelson.operators.dimensions import DimensionSpec
from keelson.operators.ranking import best_per_group
from keelson.operators.sequences import previous_value
from keelson.operators.timelines import rebuild_timeline
from keelson.sources.tables import read_table, table_path, write_table
from keelson.workspace import is_complete, list_folders, run_folder

SPEC = DimensionSpec()


def _target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_dim")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_updates")


def _batch(spark: SparkSession, tables_dir: str, b: int) -> DataFrame:
    return _updates(spark, tables_dir).where(F.col("batch_no") == F.lit(b)).drop("batch_no")


def dimension_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change-detection fingerprint of every dimension row and every update row."""
    t = _target(spark, tables_dir).select(F.lit("target").alias("origin"), "customer_id", SPEC.fingerprint().alias("hash_value"))
    s = _updates(spark, tables_dir).select(F.lit("source").alias("origin"), "customer_id", SPEC.fingerprint().alias("hash_value"))
    return t.unionByName(s)


def scd2_changed_rows(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """Update rows paired with the open version of their key whose values differ."""
    return dims.changed_rows(_target(spark, tables_dir), _batch(spark, tables_dir, b), SPEC)


def scd2_expired_versions(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """Open versions closed by batch ``b``."""
    return dims.expired_versions(_target(spark, tables_dir), _batch(spark, tables_dir, b), SPEC)


def scd2_new_versions(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """A new open version for every row of batch ``b``."""
    return dims.new_versions(_batch(spark, tables_dir, b), SPEC)


def scd2_carried_rows(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """Dimension rows that batch ``b`` leaves alone."""
    return dims.carried_rows(_target(spark, tables_dir), _batch(spark, tables_dir, b), SPEC)


def merge_dimension(
    spark: SparkSession, target_path: str, updates_path: str, output_path: str, b: int = 1,
    spec: DimensionSpec = SPEC,
) -> dict[str, int]:
    """Apply batch ``b`` of the updates at ``updates_path`` to the dimension at
    ``target_path`` and write the next state to ``output_path`` (which must not exist).

    Returns the row counts of every stage, gathered while the write runs.
    """
    if output_path.rstrip("/") == target_path.rstrip("/"):
        raise ValueError("the new dimension state must not overwrite its input")
    target = spark.read.parquet(target_path)
    source = spark.read.parquet(updates_path).where(F.col("batch_no") == F.lit(b)).drop("batch_no")
    merged, obs = dims.observed_merge(target, source, spec)
    write_table(merged, output_path)
    return dims.stage_counts(obs)


def scd2_dimension_merge_job(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """Apply one update batch as type 2 history and return the new dimension state."""
    out = f"{run_folder(spark, 'scd2_merge')}/dimension"
    counts = merge_dimension(spark, table_path(tables_dir, "customer_dim"), table_path(tables_dir, "customer_updates"), out, b)
    _write_counts(spark, counts, f"{out}_stage_counts")
    return spark.read.parquet(out)


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    order = ["target", "source", "changed", "expired", "new", "carried", "final"]
    return spark.createDataFrame([(k, counts[k]) for k in order], "stage string, n_rows bigint")


def _write_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    write_table(_counts_frame(spark, counts).coalesce(1), path)


def scd2_stage_counts(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """Row counts at each stage of one merge, observed during the merge's own write."""
    out = f"{run_folder(spark, 'scd2_stage_counts')}/dimension"
    counts = merge_dimension(spark, table_path(tables_dir, "customer_dim"), table_path(tables_dir, "customer_updates"), out, b)
    _write_counts(spark, counts, f"{out}_stage_counts")
    return spark.read.parquet(f"{out}_stage_counts")


def scd2_merge_keep_unchanged(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """Type 2 merge that leaves an unchanged re-sent row's open version alone."""
    return dims.merge_keep_unchanged(_target(spark, tables_dir), _batch(spark, tables_dir, b), SPEC)


def scd2_merge_null_safe(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """Type 2 merge that compares tracked columns one by one, NULL equal to NULL."""
    return dims.merge(_target(spark, tables_dir), _batch(spark, tables_dir, b), DimensionSpec(compare="columns"))


def replay_batches(
    spark: SparkSession, target_path: str, updates_path: str, work_path: str, spec: DimensionSpec = SPEC
) -> str:
    """Apply every batch in ``batch_no`` order, each output becoming the next target.

    Each state is written to its own folder ``state-<batch>-<id>`` under ``work_path``.
    Calling again with the same ``work_path`` resumes after the last completed state;
    unfinished folders are ignored. Returns the folder of the final state.
    """
    last = spark.read.parquet(updates_path).agg(F.max("batch_no")).first()[0]
    done = {}
    for name in list_folders(spark, work_path):
        parts = name.split("-")
        if len(parts) == 3 and parts[0] == "state" and is_complete(spark, f"{work_path}/{name}"):
            done[int(parts[1])] = f"{work_path}/{name}"
    current = target_path
    for b in range(1, (last or 0) + 1):
        if b in done:
            current = done[b]
            continue
        out = f"{work_path}/state-{b:06d}-{uuid.uuid4().hex[:8]}"
        merge_dimension(spark, current, updates_path, out, b, spec)
        current = out
    return current


def scd2_replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after applying all update batches in order."""
    final = replay_batches(
        spark, table_path(tables_dir, "customer_dim"), table_path(tables_dir, "customer_updates"),
        run_folder(spark, "scd2_replay"),
    )
    return spark.read.parquet(final)


def dimension_timeline_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every customer's history from all versions and updates in the order of their dates.

    A merge applies updates in the order they arrive, so a late one leaves an interval that ends before it starts. Here
    it lands in its place. On one day, updates count before stored versions. Rows without a key or
    a valid date go to a quarantine table; the rebuilt dimension is written beside it.
    """
    dim, ups = _target(spark, tables_dir), _updates(spark, tables_dir)
    closed = (F.col("is_current") != SPEC.open_flag) & is_iso_date(F.col("end_date")) & (F.col("end_date") > F.col("start_date"))
    stored = dim.select(
        F.lit("dimension").alias("origin"),
        *["customer_id", *SPEC.tracked, "start_date"],
        F.when(closed, F.col("end_date")).alias("end_date"),
        F.struct((F.col("is_current") == SPEC.open_flag).alias("open"), F.col("end_date").alias("until")).alias("stored"),
    )
    sent = ups.select(F.lit("update").alias("origin"), "customer_id", *SPEC.tracked, F.col("update_date").alias("start_date"), "batch_no")
    images = stored.unionByName(sent, allowMissingColumns=True)
    usable = F.col("customer_id").isNotNull() & is_iso_date(F.col("start_date"))
    out = run_folder(spark, "dimension_timeline")
    rejected = images.where(~usable).select("origin", "customer_id", *SPEC.tracked, F.col("start_date").alias("dated"), "batch_no")
    write_table(rejected, f"{out}/quarantine")
    precedence = [
        F.col("batch_no").desc_nulls_last(),
        F.col("stored.open").desc(),
        F.col("stored.until").desc_nulls_last(),
        *(F.col(c).asc_nulls_first() for c in SPEC.tracked),
    ]
    return spark.read.parquet(write_table(rebuild_timeline(images.where(usable), precedence, SPEC), f"{out}/dimension"))


def current_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open versions of the dimension."""
    return _target(spark, tables_dir).where(F.col("is_current") == "Y")


def dimension_as_of_date(spark: SparkSession, tables_dir: str, d: str = "2024-03-15") -> DataFrame:
    """The versions valid on ISO date ``d`` (``start_date <= d < end_date`` as text)."""
    dim = _target(spark, tables_dir)
    valid = F.col("customer_id").isNotNull() & (F.col("start_date") <= F.lit(d)) & (F.lit(d) < F.col("end_date"))
    return dim.where(valid).select("customer_id", "name", "city", "email", "start_date", "end_date")


def dimension_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose history breaks type 2 rules: not one open version, inverted,
    overlapping or gapped intervals."""
    dim = _target(spark, tables_dir).where(F.col("customer_id").isNotNull())
    per_key = dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col("is_current") == "Y").alias("n_open"),
        F.coalesce(F.max(F.col("end_date") < F.col("start_date")), F.lit(False)).alias("inverted"),
    )
    dated = dim.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "customer_id", "start_date", "end_date"
    )
    # Bucket each key's history by start month so one long history cannot fill one task.
    prev = previous_value(
        dated, ["customer_id"], ["start_date", "end_date"], "end_date", "__prev_end", F.substring("start_date", 1, 7)
    )
    pairs = prev.where(F.col("__prev_end").isNotNull()).groupBy("customer_id").agg(
        F.max(F.col("__prev_end") > F.col("start_date")).alias("overlap"),
        F.max(F.col("__prev_end") < F.col("start_date")).alias("gap"),
    )
    report = per_key.join(pairs, "customer_id", "left").select(
        "customer_id", "n_versions", "n_open", "inverted",
        F.coalesce("overlap", F.lit(False)).alias("overlap"),
        F.coalesce("gap", F.lit(False)).alias("gap"),
    )
    return report.where((F.col("n_open") != 1) | F.col("inverted") | F.col("overlap") | F.col("gap"))


def update_batch_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest update image per customer: highest batch, then latest date, then the
    smallest name, city and e-mail."""
    ups = _updates(spark, tables_dir).where(F.col("customer_id").isNotNull())
    newest = [F.col("batch_no").desc(), F.col("update_date").desc_nulls_last()]
    return best_per_group(ups, ["customer_id"], [*newest, *(F.col(c).asc_nulls_first() for c in SPEC.tracked)])


def update_batch_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update rows that cannot be applied cleanly, with the first failing check; the list
    is written to a quarantine table."""
    ups = _updates(spark, tables_dir)
    dupes = (
        ups.where(F.col("customer_id").isNotNull())
        .groupBy("batch_no", "customer_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where("__n > 1")
    )
    latest_open = (
        _target(spark, tables_dir)
        .where((F.col("is_current") == "Y") & F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("start_date").alias("__open_start"))
    )
    keyed = ups.where(F.col("customer_id").isNotNull())
    checked = keyed.join(dupes, ["batch_no", "customer_id"], "left").join(latest_open, "customer_id", "left")
    reason = (
        F.when(~is_iso_date(F.col("update_date")), "null_date")
        .when(F.col("__n").isNotNull(), "duplicate_key")
        .when(F.col("update_date") <= F.col("__open_start"), "late_date")
    )
    # Rows without a key fail the first check; they skip the joins, where they would
    # all land in one task.
    null_keys = ups.where(F.col("customer_id").isNull()).select(
        "batch_no", "customer_id", "update_date", F.lit("null_key").alias("reason")
    )
    out = (
        checked.select("batch_no", "customer_id", "update_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .unionByName(null_keys)
    )
    path = write_table(out, f"{run_folder(spark, 'update_batch_checks')}/quarantine")
    return spark.read.parquet(path)


def customer_email_clusters(spark: SparkSession, tables_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Customers linked through shared normalised e-mail addresses, as connected groups.

    Every customer of an e-mail is linked with its smallest customer, so an address shared
    by very many costs one link each. Groups grow until no link changes;
    reaching ``max_rounds``, if given, raises an error.
    """
    dim = _target(spark, tables_dir).where(F.col("customer_id").isNotNull())
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    used = dim.select("customer_id", email.alias("e")).where(F.col("e").isNotNull() & (F.col("e") != "")).distinct()
    first = used.groupBy("e").agg(F.min("customer_id").alias("first_id"))
    groups = connected_components(used.join(first, "e"), "customer_id", "first_id", max_rounds)
    labels = (
        dim.select("customer_id")
        .distinct()
        .join(groups, F.col("customer_id") == F.col("node"), "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id"))
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", F.col("cluster_size").cast("bigint"))


def dimension_history_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dimension sorted by customer and start date, NULLs first."""
    return _target(spark, tables_dir).orderBy(F.col("customer_id").asc_nulls_first(), F.col("start_date").asc_nulls_first())


def scd2_change_details(spark: SparkSession, tables_dir: str, b: int = 1) -> DataFrame:
    """For every changed pair of batch ``b``, the tracked columns whose values differ
    (NULL equal to NULL), old and new; an empty list marks a change the fingerprint saw
    only through NULLs moving between columns."""
    pairs = dims.changed_pairs(_target(spark, tables_dir), _batch(spark, tables_dir, b), SPEC)
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in SPEC.tracked]),
        lambda x: x.isNotNull(),
    )
    return pairs.select(
        "customer_id",
        F.col("t_start_date").alias("start_date"),
        "update_date",
        changed.alias("changed_columns"),
    )
