"""Keep the customer dimension as a store of states in which a merge rewrites only what its batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import dimensions as dims
from keelson.operators.common import broadcast_if_small
from keelson.operators.dimensions import DimensionSpec
from keelson.sources.tables import read_table, write_table
from keelson.sources.versioned_store import NO_KEY, State, VersionedStore
from keelson.workspace import run_folder


def merge_batch(store: VersionedStore, batch: DataFrame, label: int, spec: DimensionSpec = DimensionSpec()) -> State:
    """Merge one batch into the store's last state and commit the result as the next one."""
    last = store.states()[-1]
    touched = {row[0] for row in batch.select(store.bucket()).distinct().collect()} - {NO_KEY}
    return store.commit(dims.merge(store.read(last, touched), batch, spec), label, touched, last)


def merge_batches(store: VersionedStore, dimension: DataFrame, updates: DataFrame, spec: DimensionSpec = DimensionSpec()) -> None:
    """Apply every ``batch_no`` of ``updates`` in order, each as a state of its own, from ``dimension`` as state 0.

    Called again after an interruption, it goes on behind the last complete state.
    """
    states = store.states()
    done = states[-1] if states else store.commit(dimension.select(*spec.columns))
    batches = sorted(row[0] for row in updates.select("batch_no").distinct().collect())
    for number in batches:
        if done.label is None or number > done.label:
            done = merge_batch(store, updates.where(F.col("batch_no") == number).drop("batch_no"), number, spec)


def state_report(store: VersionedStore, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """One row per state: its rows, its open versions, and the rows added and removed since the state before.

    Every stored folder is read once. It counts for all states that name it, and as added or removed only where a state
    begins or ceases to, so unchanged buckets are never compared.
    """
    states = store.states()
    named = [(s.number, f) for s in states for folders in s.parts.values() for f in folders]
    spark = store.spark
    uses = spark.createDataFrame(named, "state_no int, folder string")
    changes = []
    for before, state in zip([None, *states], states, strict=False):
        old, new = ({f for folders in s.parts.values() for f in folders} if s else set() for s in (before, state))
        changes += [(state.number, f, 1) for f in new - old] + [(state.number, f, -1) for f in old - new]
    changed = spark.createDataFrame(changes, "state_no int, folder string, step int")
    numbers = spark.createDataFrame([(s.number, s.label) for s in states], "state_no int, batch_no int")
    if not named:
        return numbers.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_rows", "n_open", "n_added", "n_removed")])
    # The part of a file's path below the store names its folder.
    folder = F.regexp_extract("_metadata.file_path", r"(parts/[^/]+/__bucket=-?[0-9]+)/[^/]*$", 1)
    rows = spark.read.schema(store.read(states[0]).schema).parquet(*sorted({f"{store.root}/{f}" for _, f in named}))
    rows = rows.select("*", folder.alias("folder"))
    sizes = rows.groupBy("folder").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(spec.is_open()).alias("n_open"))
    totals = uses.join(sizes, "folder").groupBy("state_no").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_open").alias("n_open"))
    moved = rows.join(broadcast_if_small(changed), "folder").groupBy("state_no", *spec.columns).agg(F.sum("step").alias("n"))
    moves = moved.groupBy("state_no").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_removed")
    )
    return numbers.join(totals, "state_no", "left").join(moves, "state_no", "left").fillna(0, ["n_rows", "n_open", "n_added", "n_removed"])


def dimension_store_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all update batches into a store of the customer dimension and describe each state."""
    root = run_folder(spark, "dimension_store")
    store = VersionedStore(spark, f"{root}/store", "customer_id")
    merge_batches(store, read_table(spark, tables_dir, "customer_dim"), read_table(spark, tables_dir, "customer_updates"))
    return spark.read.parquet(write_table(state_report(store), f"{root}/states"))
