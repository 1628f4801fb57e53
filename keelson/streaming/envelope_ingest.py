"""Continuous loading of Base64 JSON export files, exactly once each.

Each micro-batch records every new delivery ``(path, modified_at)`` with its status,
writes the rows of accepted files, and quarantines rejected ones with the reason. A
delivery already recorded by an earlier batch is skipped, so copies load once. The
loaded table is resolved on read: for every path only the rows of its newest delivery
count, so a re-delivery replaces the path's earlier rows and a rejected re-delivery
removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources import envelopes as env
from keelson.sources.tables import NAME_ENVELOPES
from keelson.streaming.batches import BatchStore
from keelson.workspace import ensure_checkpoint_dir

_DELIVERIES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)
_ROWS = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in env.ENVELOPE_COLUMNS]
)


class EnvelopeSink:
    """``foreachBatch`` handler that records deliveries, quarantines rejected files and
    writes the rows of accepted ones."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 100):
        self.store = BatchStore(spark, root)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.committed_attempt(batch_id):
            return
        attempt = self.store.new_attempt(batch_id)
        known = self.store.read("deliveries", _DELIVERIES, before=batch_id).select("path", "modified_at")
        fresh = env.distinct_deliveries(batch).join(known, ["path", "modified_at"], "left_anti")
        ensure_checkpoint_dir(batch.sparkSession)
        parsed = env.parse(env.decode(fresh)).drop("json_text").checkpoint()
        parsed.select("path", "modified_at", "status").write.parquet(f"{attempt}/deliveries")
        env.quarantine(parsed).write.parquet(f"{attempt}/quarantine")
        env.rows_of(parsed, keys=("path", "modified_at")).write.parquet(f"{attempt}/rows")
        self.store.commit(attempt)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.store.compact({"deliveries": _DELIVERIES, "rows": _ROWS}, batch_id)

    def loaded(self) -> DataFrame:
        deliveries = self.store.read("deliveries", _DELIVERIES)
        newest = deliveries.withColumn(
            "__n", F.row_number().over(Window.partitionBy("path").orderBy(F.col("modified_at").desc()))
        ).where("__n = 1").select("path", "modified_at")
        rows = self.store.read("rows", _ROWS)
        return rows.join(newest, ["path", "modified_at"], "left_semi").select("path", *env.ENVELOPE_COLUMNS)


def run_envelope_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Load every export file landed under ``landing`` (Parquet rows of path,
    modified_at, content) and return the loaded table; resumable from ``root``."""
    stream = spark.readStream.schema(NAME_ENVELOPES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    sink = EnvelopeSink(spark, root)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.loaded()
