"""Helpers shared by the operators that hand Arrow batches to Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# What this Python worker keeps from task to task, by stage.
_kept: dict[int | None, dict[tuple, Any]] = {}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions that the session asks for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def word_count(text: Column) -> Column:
    """Words of ``text`` (runs of anything but ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut or join batches so that each holds about ``max_bytes`` of ``column``.

    A single longer value makes a batch of its own; no value is ever cut.
    """
    _of_this_stage()
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        done = 0
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        for i, length in enumerate(lengths):
            if size and size + length > max_bytes:
                held.append(batch.slice(done, i - done))
                yield _joined(held)
                held, size, done = [], 0, i
            size += length
        held.append(batch.slice(done))
    if any(len(b) for b in held):
        yield _joined(held)
    held, batch = [], None
    release_memory()


def _of_this_stage() -> dict[tuple, Any]:
    """What the worker keeps for the stage of its task; what it kept for others goes."""
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if _kept and stage not in _kept:
        _kept.clear()
        release_memory()
    return _kept.setdefault(stage, {})


def kept_in_stage(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, made once by each Python worker and kept for its further tasks of the same stage.

    A worker serves one stage after another, so what it kept for good would take memory from all that follow.
    """
    kept = _of_this_stage()
    if (make, args) not in kept:
        kept[make, args] = make(*args)
    return kept[make, args]


def release_memory() -> None:
    """Give back what Arrow keeps for later use: a Python worker outlives its task, and the next stage may need none of it."""
    pa.default_memory_pool().release_unused()


def _joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut an array of texts so that each part holds about ``max_bytes``; no text is ever cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(at, to - at)
        at = to
