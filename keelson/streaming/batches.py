"""Exactly-once outputs for ``foreachBatch`` sinks on plain files.

Every micro-batch writes its outputs into a fresh attempt folder
``<root>/batches/<batch id>/<attempt>/`` and then drops a ``_COMMITTED`` marker.
A batch that Spark replays after a failure is skipped when an attempt of it was
already committed; an unfinished attempt is simply never read. Readers see only
committed attempts, so a restart neither loses nor double counts a batch.

Parts that grow with the stream (logs, loaded rows) can be compacted: all committed
batches up to some id are rewritten once into ``<root>/compacted/<id>/<attempt>/``
(committed the same way), and readers then take the newest compaction plus the
batches after it. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keelson.workspace import _fs, exists, list_folders

_MARKER = "_COMMITTED"


class BatchStore:
    """Committed per-batch folders (and compactions) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed_in(self, base: str) -> str | None:
        for name in list_folders(self.spark, base):
            if exists(self.spark, f"{base}/{name}/{_MARKER}"):
                return f"{base}/{name}"
        return None

    def committed_attempt(self, batch_id: int) -> str | None:
        return self._committed_in(f"{self.root}/batches/{batch_id:012d}")

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.root}/batches/{batch_id:012d}/{uuid.uuid4().hex[:12]}"

    def commit(self, attempt: str) -> None:
        fs, p = _fs(self.spark, f"{attempt}/{_MARKER}")
        fs.create(p, False).close()

    def committed(self, before: int | None = None, after: int | None = None) -> list[tuple[int, str]]:
        """(batch id, attempt folder) of committed batches in ``(after, before)``, oldest first."""
        out = []
        for name in list_folders(self.spark, f"{self.root}/batches"):
            b = int(name)
            if (before is not None and b >= before) or (after is not None and b <= after):
                continue
            attempt = self.committed_attempt(b)
            if attempt:
                out.append((b, attempt))
        return out

    def compaction(self, before: int | None = None) -> tuple[int, str] | None:
        """The newest committed compaction covering only batches before ``before``."""
        best = None
        for name in list_folders(self.spark, f"{self.root}/compacted"):
            upto = int(name)
            if before is not None and upto >= before:
                continue
            attempt = self._committed_in(f"{self.root}/compacted/{name}")
            if attempt and (best is None or upto > best[0]):
                best = (upto, attempt)
        return best

    def _paths(self, part: str, before: int | None) -> list[str]:
        base = self.compaction(before)
        paths = [f"{base[1]}/{part}"] if base and exists(self.spark, f"{base[1]}/{part}") else []
        for _, a in self.committed(before, after=base[0] if base else None):
            if exists(self.spark, f"{a}/{part}"):
                paths.append(f"{a}/{part}")
        return paths

    def read(self, part: str, schema, before: int | None = None) -> DataFrame:
        """``part`` over committed batches (optionally only those before a batch)."""
        paths = self._paths(part, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # One scan over all folders: the file listing is done in parallel and filters
        # reach each file's row-group statistics.
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, parts: dict, upto: int) -> str | None:
        """Rewrite every part of the batches up to ``upto`` into one compacted folder."""
        if self.compaction(upto + 1) and self.compaction(upto + 1)[0] == upto:
            return None
        attempt = f"{self.root}/compacted/{upto:012d}/{uuid.uuid4().hex[:12]}"
        for part, schema in parts.items():
            self.read(part, schema, before=upto + 1).write.parquet(f"{attempt}/{part}")
        self.commit(attempt)
        return attempt
