"""A ledger of charges that grows by one posting for each delivery of crossings.

A posting has a row for every crossing that the delivery brings, and one for every earlier crossing whose charge it changes. Postings
are only ever added, so the amounts of all postings together are the charges of everything received so far.

A late crossing can only turn others into repeats, never back, and only those of its vehicle within the repeat window after it.
So a posting prices the new crossings together with what the ledger holds for their dates and the days around them, whatever
the size of the ledger. Of older postings it reads only the transaction ids, to leave out copies sent again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import pricing
from keelson.workspace import is_complete, list_folders

_SCHEMA = (
    "txn_id bigint, vehicle_no string, vehicle_type string, crossing_time timestamp_ntz, is_repeat boolean, toll_amount int, "
    "is_new boolean, change int, week_start date, posting string, crossing_date date"
)


@dataclass(frozen=True)
class TollLedger:
    """The ledger in folder ``root``. One writer at a time may post; an interrupted posting is never read."""

    spark: SparkSession
    root: str

    def postings(self) -> dict[_dt.date, str]:
        """The complete postings' folders by the week they post."""
        names = [n for n in list_folders(self.spark, self.root) if is_complete(self.spark, f"{self.root}/{n}")]
        return {_dt.date.fromisoformat(name.split("=")[1][:10]): f"{self.root}/{name}" for name in names}

    def entries(self) -> DataFrame:
        """All rows posted so far."""
        folders = self.postings().values()
        if not folders:
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).option("basePath", self.root).parquet(*folders)

    def post(self, week_start: _dt.date, delivery: DataFrame, tariff: DataFrame) -> None:
        """Post the crossings received in a week. A week that is posted already stays as it is."""
        if week_start in self.postings():
            return
        posted = self.entries()
        new = pricing.dedupe_crossings(delivery).join(posted.where("is_new").select("txn_id"), "txn_id", "left_anti")
        kept = ("txn_id", "vehicle_no", "vehicle_type", "crossing_time")
        new = new.select(*kept, F.lit(False).alias("was_repeat"), F.lit(None).cast("int").alias("old_amount"), F.lit(True).alias("is_new")).checkpoint()
        # The window reaches at most this many days to either side. One row for each date of the delivery comes to the driver.
        reach = range(-pricing.REPEAT_WINDOW.days - 1, pricing.REPEAT_WINDOW.days + 2)
        dates = [row[0] for row in new.select(F.to_date("crossing_time")).distinct().collect() if row[0]]
        near = posted.where(F.col("crossing_date").isin(sorted({d + _dt.timedelta(days=n) for d in dates for n in reach})))
        # A crossing has a second entry once it has become a repeat.
        known = near.groupBy(*kept).agg(
            F.max("is_repeat").alias("was_repeat"), F.max_by("toll_amount", F.col("is_repeat")).alias("old_amount"), F.lit(False).alias("is_new")
        )
        linked = pricing.with_previous_crossing(new.unionByName(known), read_once=True)
        follows = F.coalesce(F.col("crossing_time") <= F.col("prev_crossing_time") + F.lit(pricing.REPEAT_WINDOW), F.lit(False))
        # The crossing that made an earlier one a repeat may lie before the dates read.
        repeats = linked.withColumn("is_repeat", F.col("was_repeat") | follows)
        charged = pricing.with_charges(repeats, tariff, {"toll_amount": F.col("is_repeat")}, free=pricing.FREE_CLASSES)
        changed = charged.where(F.col("is_new") | ~F.col("toll_amount").eqNullSafe(F.col("old_amount")))
        rows = changed.select(
            *kept,
            "is_repeat",
            "toll_amount",
            "is_new",
            (F.coalesce("toll_amount", F.lit(0)) - F.coalesce("old_amount", F.lit(0))).alias("change"),
            F.lit(week_start).alias("week_start"),
            F.to_date("crossing_time").alias("crossing_date"),
        )
        rows.write.partitionBy("crossing_date").parquet(f"{self.root}/posting={week_start.isoformat()}-{uuid.uuid4().hex[:8]}")

    def daily(self) -> DataFrame:
        """For each posting and crossing date: crossings that are new, those charged anew, and the change in revenue."""
        return self.entries().groupBy("week_start", "crossing_date").agg(
            F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias("n_repriced"), F.sum("change").alias("amount")
        )
