"""Pack documents into fixed-length training windows by the sum-of-squares rule.

A document longer than a window fills whole windows first. What is left of it goes, uncut,
to the fill level for which the sum of the squared numbers of partly filled windows at each
level becomes smallest. This keeps the levels varied, so that later documents find a
window that they complete. The numbers are kept in an array indexed by level.

Each task packs what it reads, in one pass and without a shuffle. At the end of a task the few
open windows are joined and cut into full ones, and the last rest into windows whose
lengths are powers of two, which need no padding.

Defined cases: a null or empty text is its end id alone; a null key and rows that repeat are
packed like any others; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.rows import slices
from keelson.llm.token_file import END_ID
from keelson.llm.tokens import BATCH_BYTES, ID, encoder

WINDOW = 1024
_ROWS = 4096

# A run of one document's ids: its key, the ids before it, all ids of the document, the ids.
Piece = tuple[object, int, int, bytes]


class Packer:
    """Fills windows with pieces; full windows come back as lists of pieces."""

    def __init__(self, window: int):
        self.window = window
        self._counts = np.zeros(window + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def add(self, key: object, ids: bytes) -> Iterator[list[Piece]]:
        """Place one document."""
        total = len(ids) // ID.itemsize
        whole = total - total % self.window
        for at in range(0, whole, self.window):
            yield [_cut((key, 0, total, ids), at, at + self.window)]
        if whole < total:
            piece = _cut((key, 0, total, ids), whole, total)
            level = self._best_level(total - whole)
            pieces = self._open[level].pop() if level else []
            pieces.append(piece)
            filled = level + total - whole
            self._counts[level] -= level > 0
            if filled == self.window:
                yield pieces
            else:
                self._open[filled].append(pieces)
                self._counts[filled] += 1

    def _best_level(self, length: int) -> int:
        """The level whose window should take ``length`` ids; 0 opens a new window.

        Moving a window from level a to b changes the sum by 2 * (count[b] - count[a] + 1);
        empty and full windows do not count.
        """
        last = self.window - length
        change = 2 * (self._counts[length : self.window + 1] - self._counts[: last + 1] + 1)
        change[0] = 2 * self._counts[length] + 1
        change[last] = 1 - 2 * self._counts[last] if last else 0
        usable = self._counts[: last + 1] > 0
        usable[0] = True
        return int(np.argmin(np.where(usable, change, np.iinfo(np.int64).max)))

    def finish(self) -> Iterator[list[Piece]]:
        """Close the open windows: full ones, then one for each power of two in the rest."""
        rest = [piece for level in self._open for pieces in level for piece in pieces]
        left = sum(len(piece[3]) for piece in rest) // ID.itemsize
        while left:
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                piece = rest.pop()
                size = len(piece[3]) // ID.itemsize
                if size > room:
                    rest.append(_cut(piece, room, size))
                    piece = _cut(piece, 0, room)
                pieces.append(piece)
                room -= min(size, room)
            yield pieces


def _cut(piece: Piece, start: int, end: int) -> Piece:
    key, before, total, ids = piece
    return key, before + start, total, ids[start * ID.itemsize : end * ID.itemsize]


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, tokenizer: str | None = None
) -> DataFrame:
    """Pack every document into windows of at most ``window`` ids.

    Returns one row per piece: ``key``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the window). The pieces of a window leave no gap.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType(
        [
            T.StructField("key", rows.schema["key"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    end = np.array([END_ID], ID).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(window)
        sequence = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        key_type = pa.null()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        def place(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for filled in windows:
                offset = 0
                for k, start, total, ids in filled:
                    length = len(ids) // ID.itemsize
                    out.append((k, start, length, ids, total, sequence, offset))
                    offset += length
                sequence += 1

        for batch in slices(batches, "text", BATCH_BYTES):
            key_type = batch.schema.field("key").type
            for k, ids in zip(batch["key"].to_pylist(), encode(batch["text"]), strict=True):
                place(packer.add(k, ids + end))
                if len(out) >= _ROWS:
                    yield batch_of(out)
                    out = []
        place(packer.finish())
        if out:
            yield batch_of(out)

    return rows.mapInArrow(pieces, schema)
