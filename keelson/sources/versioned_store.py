"""Keep all states of a growing table, where a new state shares with the last one whatever did not change.

Rows are dealt into buckets by a hash of their key. A state is a manifest: a small table that names, for each bucket, the
folders with its rows. A change writes the buckets that it touches to new folders and then a new manifest; nothing
stored is ever changed. A state exists once its manifest is complete, so an interrupted change leaves only
folders that no state names, and the last state stays readable.

One writer at a time may add states; any number may read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import write_table
from keelson.workspace import is_complete, list_folders

# Rows without a key never match any other, so they are only ever added to, never rewritten.
NO_KEY = -1


@dataclass(frozen=True)
class State:
    """State ``number``, made by the change ``label``; ``parts`` lists each bucket's folders."""

    number: int
    label: int | None
    parts: dict[int, list[str]]


@dataclass(frozen=True)
class VersionedStore:
    """The store in folder ``root``, whose rows are dealt into ``buckets`` by ``key``."""

    spark: SparkSession
    root: str
    key: str
    buckets: int = 64

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.when(F.col(self.key).isNull(), NO_KEY).otherwise(F.pmod(F.xxhash64(self.key), F.lit(self.buckets))).cast("int")

    def states(self) -> list[State]:
        """All complete states in order."""
        folders = [f"{self.root}/states/{name}" for name in list_folders(self.spark, f"{self.root}/states")]
        complete = [folder for folder in folders if is_complete(self.spark, folder)]
        if not complete:
            return []
        found: dict[int, State] = {}
        for row in self.spark.read.parquet(*complete).orderBy("number", "bucket", "folder").collect():
            state = found.setdefault(row["number"], State(row["number"], row["label"], {}))
            if row["folder"] is not None:
                state.parts.setdefault(row["bucket"], []).append(row["folder"])
        return list(found.values())

    def read(self, state: State, buckets: set[int] | None = None) -> DataFrame:
        """The rows of a state, or only those of some buckets."""
        folders = [f for bucket, parts in state.parts.items() if buckets is None or bucket in buckets for f in parts]
        schema = self.spark.read.parquet(f"{self.root}/schema").schema
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{f}" for f in folders)) if folders else self.spark.createDataFrame([], schema)

    def commit(self, rows: DataFrame, label: int | None = None, replaced: set[int] = frozenset(), last: State | None = None) -> State:
        """Add the state that has ``rows`` in place of what ``last`` holds in the ``replaced`` buckets."""
        number = last.number + 1 if last else 0
        if last is None:
            write_table(rows.limit(0), f"{self.root}/schema", mode="ignore")
        written = f"parts/{number:06d}-{uuid.uuid4().hex[:8]}"
        dealt = rows.withColumn("__bucket", self.bucket())
        # Rows without a key are spread by all their columns: they may be many.
        spread = F.when(F.col("__bucket") == NO_KEY, F.pmod(F.hash(*rows.columns), F.lit(16))).otherwise(F.lit(0))
        dealt.repartition("__bucket", spread).write.partitionBy("__bucket").parquet(f"{self.root}/{written}")
        parts = {b: list(f) for b, f in last.parts.items() if b not in replaced} if last else {}
        for name in list_folders(self.spark, f"{self.root}/{written}"):
            if name.startswith("__bucket="):
                parts.setdefault(int(name.split("=")[1]), []).append(f"{written}/{name}")
        named = [(number, label, b, f) for b, folders in parts.items() for f in folders] or [(number, label, None, None)]
        manifest = self.spark.createDataFrame(named, "number int, label int, bucket int, folder string").coalesce(1)
        write_table(manifest, f"{self.root}/states/{number:06d}-{uuid.uuid4().hex[:8]}")
        return State(number, label, parts)
