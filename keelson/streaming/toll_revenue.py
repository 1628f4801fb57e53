"""Daily toll revenue maintained continuously from a stream of crossings.

Rows received more than ``late_after`` after their crossing time are excluded and
written to a side table by their own file sink. Of the remaining rows, the copy of
each transaction received first counts. By default this is exact: each micro-batch
keeps its earliest copy per transaction and drops transactions already in the log
(a scan of the log's narrow ``txn_id`` column, compacted every ``compact_every``
batches). With ``dedupe="state"`` Structured Streaming's state store remembers the
transaction ids instead (bounded per-batch cost; with ``dedupe_horizon`` also bounded
state), but within one micro-batch any on-time copy may be the one kept. Each micro-batch appends its new crossings to a log
(sorted by crossing date, so row-group statistics skip other days) and re-prices only
the days it can affect: a new crossing
changes charges at most ``repeat window`` later, so the days of the new rows and the
day after are recomputed from the log, reading one day of context before. The totals
table is small (one row per day) and each batch commits a new version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import pricing
from keelson.operators.common import broadcast_if_small
from keelson.sources.tables import TOLL_CROSSINGS
from keelson.streaming.batches import BatchStore

LATE_AFTER = _dt.timedelta(hours=24)

_LOG = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("vehicle_no", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("crossing_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("crossing_date", T.DateType()),
    ]
)
_TOTALS = T.StructType([T.StructField("crossing_date", T.DateType()), T.StructField("total_toll", T.LongType())])


def is_late(late_after: _dt.timedelta = LATE_AFTER) -> F.Column:
    """True when a typed crossing arrived more than ``late_after`` after its time."""
    limit = F.col("crossing_time") + F.make_dt_interval(secs=F.lit(late_after.total_seconds()))
    return F.coalesce(F.col("received_at") > limit, F.lit(False))


class TollRevenueSink:
    """``foreachBatch`` handler that keeps the daily totals under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, tariff: DataFrame, compact_every: int = 100, exact: bool = True
    ):
        self.store = BatchStore(spark, root)
        self.tariff = tariff
        self.compact_every = compact_every
        self.exact = exact

    def totals(self, before: int | None = None) -> DataFrame:
        versions = self.store.committed(before)
        if not versions:
            return self.store.spark.createDataFrame([], _TOTALS)
        return self.store.spark.read.schema(_TOTALS).parquet(f"{versions[-1][1]}/totals")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds crossings that are not late (in ``state`` mode, also not seen
        in an earlier batch)."""
        if self.store.committed_attempt(batch_id):
            return
        spark = batch.sparkSession
        attempt = self.store.new_attempt(batch_id)
        # Kept for the duration of the batch: it feeds the size check, both joins and the write.
        fresh = (
            pricing.dedupe_crossings(batch.drop("bad_time"))
            .drop("n_copies")
            .withColumn("crossing_date", F.to_date("crossing_time"))
            .persist()
        )
        cached = fresh
        if self.exact:
            # Find which of this batch's ids the log already holds: the batch ids are
            # broadcast (after a size check) so the log is only scanned, never shuffled.
            ids = broadcast_if_small(fresh.select("txn_id"), max_rows=5_000_000)
            seen = self.store.read("log", _LOG, before=batch_id).select("txn_id").join(ids, "txn_id", "left_semi")
            fresh = fresh.join(seen, "txn_id", "left_anti")
        fresh.sortWithinPartitions("crossing_date").write.parquet(f"{attempt}/log")
        new_log = spark.read.schema(_LOG).parquet(f"{attempt}/log")
        touched = [r[0] for r in new_log.select("crossing_date").distinct().collect()]
        affected = set()
        for d in touched:
            affected.add(d)
            if d is not None:
                affected.add(d + _dt.timedelta(days=1))
        previous = self.totals(before=batch_id)
        if affected:
            recomputed = self._recompute(batch_id, affected, new_log)
            dated = [d for d in affected if d is not None]
            keep = ~F.col("crossing_date").isin(dated) if dated else F.lit(True)
            if None in affected:
                keep = keep & F.col("crossing_date").isNotNull()
            previous = previous.where(keep).unionByName(recomputed)
        previous.coalesce(1).write.parquet(f"{attempt}/totals")
        self.store.commit(attempt)
        cached.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.store.compact({"log": _LOG}, batch_id)

    def _recompute(self, batch_id: int, affected: set, new_log: DataFrame) -> DataFrame:
        dated = sorted(d for d in affected if d is not None)
        log = self.store.read("log", _LOG, before=batch_id).unionByName(new_log)
        parts = []
        if dated:
            window = log.where(
                F.col("crossing_date").between(F.lit(dated[0] - _dt.timedelta(days=1)), F.lit(dated[-1]))
            )
            charged = pricing.charge_crossings(pricing.with_previous_crossing(window.drop("crossing_date"), read_once=True), self.tariff)
            parts.append(pricing.daily_totals(charged.where(F.col("crossing_date").isin(dated))))
        if None in affected:
            undated = log.where(F.col("crossing_date").isNull()).drop("crossing_date")
            charged = pricing.charge_crossings(pricing.with_previous_crossing(undated, read_once=True), self.tariff)
            parts.append(pricing.daily_totals(charged))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("crossing_date", F.col("total_toll").cast("bigint"))


def run_toll_revenue_stream(
    spark: SparkSession,
    landing: str,
    tariff: DataFrame,
    root: str,
    files_per_batch: int = 1,
    late_after: _dt.timedelta = LATE_AFTER,
    dedupe: str = "exact",
    dedupe_horizon: _dt.timedelta | None = None,
    compact_every: int = 100,
) -> DataFrame:
    """Process every crossing file that has landed under ``landing`` (Parquet, in file
    order) and return the current daily totals; late rows go to ``<root>/late``.

    Checkpoints live under ``root``, so calling again after more files land resumes
    where the last run stopped. ``dedupe`` is ``"exact"`` (the earliest copy received
    always counts) or ``"state"`` (state-store de-duplication; exact ids across batches,
    state growing with transactions unless ``dedupe_horizon`` bounds it). Every
    ``compact_every`` batches the crossing log is compacted into one folder.
    """
    if dedupe not in ("exact", "state"):
        raise ValueError("dedupe must be 'exact' or 'state'")
    stream = (
        spark.readStream.schema(TOLL_CROSSINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    typed = pricing.type_crossings(stream)
    late_query = (
        typed.where(is_late(late_after))
        .writeStream.format("parquet")
        .option("path", f"{root}/late")
        .option("checkpointLocation", f"{root}/checkpoint-late")
        .trigger(availableNow=True)
        .start()
    )
    on_time = typed.where(~is_late(late_after))
    if dedupe == "exact":
        first_seen = on_time
    elif dedupe_horizon is None:
        first_seen = on_time.dropDuplicates(["txn_id"])
    else:
        horizon = f"{int(dedupe_horizon.total_seconds())} seconds"
        # Watermarks need a zoned timestamp; the conversion keeps arrival order.
        first_seen = (
            on_time.withColumn("__arrival", F.col("received_at").cast("timestamp"))
            .withWatermark("__arrival", horizon)
            .dropDuplicatesWithinWatermark(["txn_id"])
            .drop("__arrival")
        )
    sink = TollRevenueSink(spark, root, tariff, compact_every, exact=dedupe == "exact")
    query = (
        first_seen.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    late_query.awaitTermination()
    return sink.totals()
