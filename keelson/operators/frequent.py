"""Frequent items by weight from one pass, in bounded memory and with a proven error."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.workspace import ensure_checkpoint_dir


def _heaviest(sums: pa.Table, max_items: int) -> pa.Table:
    """The ``max_items`` heaviest items, each lighter by the weight of the next one."""
    if len(sums) <= max_items:
        return sums
    ordered = sums.sort_by([("weight", "descending")])
    less = ordered["weight"][max_items]
    kept = ordered.slice(0, max_items)
    kept = kept.set_column(kept.schema.get_field_index("weight"), "weight", pc.subtract(kept["weight"], less))
    return kept.filter(pc.greater(kept["weight"], 0))


def frequent_items(df: DataFrame, item: str, weight: str, share: float, error: float) -> DataFrame:
    """Items that hold at least ``share`` of all weight, as ``item`` and ``weight``.

    No estimate is above the true weight, and none is below it by more than ``error`` times the total. An item is listed if its estimate is
    at least ``share - error``; so every item with ``share`` is there and none below ``share - error``. Rows without an item or
    with a weight that is NULL, NaN or not above 0 count for nothing.

    Each task keeps ``1 / error`` items. When it has twice as many, it takes the weight of the first one too many off all that
    it keeps. What one such step takes off the estimates, it takes off ``1 / error`` items and more at once, which bounds their error. The
    tasks' summaries are added up without further loss.
    """
    max_items = int(1 / error) + 1

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = pa.table({"item": pa.array([], pa.string()), "weight": pa.array([], pa.float64())})
        total = 0.0
        for batch in batches:
            total += pc.sum(batch["weight"]).as_py() or 0.0
            both = pa.concat_tables([sums, pa.Table.from_batches([batch]).cast(sums.schema)])
            sums = both.group_by("item").aggregate([("weight", "sum")]).select(["item", "weight_sum"]).rename_columns(["item", "weight"])
            if len(sums) > 2 * max_items:
                sums = _heaviest(sums, max_items)
        yield from _heaviest(sums, max_items).to_batches()
        yield pa.RecordBatch.from_pydict({"item": pa.array([None], pa.string()), "weight": [total]})

    rows = df.select(F.col(item).alias("item"), F.col(weight).cast("double").alias("weight"))
    counted = rows.where(F.col("item").isNotNull() & (F.col("weight") > 0) & ~F.isnan("weight"))
    ensure_checkpoint_dir(df.sparkSession)
    summary = counted.mapInArrow(summarize, "item string, weight double").groupBy("item").agg(F.sum("weight").alias("weight")).checkpoint()
    total = summary.where("item IS NULL").first()
    least = (share - error) * total["weight"] if total else 0.0
    return summary.where(F.col("item").isNotNull() & (F.col("weight") >= least))
