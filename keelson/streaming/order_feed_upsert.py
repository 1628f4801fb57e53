"""Continuous upsert of order images from JSON Lines exports.

Each micro-batch parses its lines under the declared schema, quarantines rejected
lines, and appends accepted order images to a log. The collection is resolved on
read: per order id the newest image wins (any feed image beats the landed documents;
among feed images the latest export, then the highest line). Replayed or repeated
lines only add equal images, which cannot change the winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keelson.plans.documents import latest_images
from keelson.sources import order_feed
from keelson.sources.tables import ORDER_FEED
from keelson.streaming.batches import BatchStore

_IMAGES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        *order_feed.ORDER.fields,
    ]
)


class OrderFeedSink:
    """``foreachBatch`` handler that quarantines bad lines and logs accepted order images."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 100):
        self.store = BatchStore(spark, root)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.committed_attempt(batch_id):
            return
        attempt = self.store.new_attempt(batch_id)
        parsed = order_feed.parse_feed(batch)
        order_feed.rejected_lines(parsed).write.parquet(f"{attempt}/quarantine")
        order_feed.accepted_orders(parsed).write.parquet(f"{attempt}/images")
        self.store.commit(attempt)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.store.compact({"images": _IMAGES}, batch_id)

    def collection(self, docs: DataFrame) -> DataFrame:
        return latest_images(docs, self.store.read("images", _IMAGES))


def run_order_feed_stream(
    spark: SparkSession, landing: str, docs: DataFrame, root: str, files_per_batch: int = 1
) -> DataFrame:
    """Ingest every feed file landed under ``landing`` and return the upserted
    collection; resumable from ``root``."""
    stream = spark.readStream.schema(ORDER_FEED).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    sink = OrderFeedSink(spark, root)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.collection(docs)
