"""Token ids in a compact binary table that numpy unpacks in bulk.

Every id takes the fewest bits that hold the vocabulary. Documents lie in ascending order
of their key in shards (one per task), shards hold blocks of whole documents, and each block
records where it begins, so a reader goes straight to any document or any span of ids.

A block is one Parquet row, so files are committed by Spark on whatever store the path names:

* ``shard``, ``block``: the place of the block; ``start``: ids before it in its shard
* ``bits``, ``n_ids``: width and number of the ids; id ``i`` begins at bit ``i * bits``
* ``keys``, ``ends``: the documents of the block and where each ends in it
* ``payload``: the packed ids as little-endian 32-bit words, filled from the lowest bit

Defined cases: a null or empty text has only the end id; a null key comes first; rows that
repeat are all kept, in text order; an empty table writes no block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.rows import partitions, slices
from keelson.llm.tokens import BATCH_BYTES, ID, encoder

END_ID = 0
BLOCK_IDS = 1 << 18
_LANES = 32


def bit_width(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store ``ids`` with ``bits`` bits each: 32 ids fill ``bits`` whole words."""
    lanes = np.zeros((-(-len(ids) // _LANES), _LANES), np.uint32)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint32)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 32)
        out[:, word] |= lanes[:, lane] << np.uint32(shift)
        if shift + bits > 32:
            out[:, word + 1] |= lanes[:, lane] >> np.uint32(32 - shift)
    return out.astype("<u4").tobytes()


def unpack(payload: bytes, bits: int, n_ids: int, first: int = 0) -> np.ndarray:
    """Ids ``first`` to ``first + n_ids`` of a payload, touching only the words that hold them."""
    group = first // _LANES
    last = -(-(first + n_ids) // _LANES)
    words = np.frombuffer(payload, "<u4", (last - group) * bits, group * bits * 4).reshape(-1, bits)
    out = np.empty((len(words), _LANES), ID)
    mask = np.uint32((1 << bits) - 1)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 32)
        value = words[:, word] >> np.uint32(shift)
        if shift + bits > 32:
            value = value | (words[:, word + 1] << np.uint32(32 - shift))
        out[:, lane] = value & mask
    skip = first - group * _LANES
    return out.reshape(-1)[skip : skip + n_ids]


def write_token_file(
    docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", tokenizer: str | None = None
) -> None:
    """Encode every text, append :data:`END_ID` to each, and write the ids to ``path``."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType(
        [
            T.StructField("shard", T.IntegerType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("bits", T.IntegerType()),
            T.StructField("n_ids", T.LongType()),
            T.StructField("keys", T.ArrayType(rows.schema["key"].dataType)),
            T.StructField("ends", T.ArrayType(T.LongType())),
            T.StructField("payload", T.BinaryType()),
        ]
    )
    end = np.array([END_ID], ID).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        bits = bit_width(encode.vocabulary)
        shard = TaskContext.get().partitionId()
        block, start, size = 0, 0, 0
        keys: list = []
        ends: list[int] = []
        parts: list[bytes] = []

        def row() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), ID), bits)
            values = [shard, block, start, bits, size, keys, ends, packed]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, types, strict=True)],
                names=schema.names,
            )

        types = None
        for batch in slices(batches, "text", BATCH_BYTES):
            types = types or [
                pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(),
                pa.list_(batch.schema.field("key").type), pa.list_(pa.int64()), pa.binary(),
            ]
            for k, ids in zip(batch["key"].to_pylist(), encode(batch["text"]), strict=True):
                ids += end
                keys.append(k)
                parts.append(ids)
                size += len(ids) // ID.itemsize
                ends.append(size)
                if size >= BLOCK_IDS:
                    yield row()
                    block, start, size = block + 1, start + size, 0
                    keys, ends, parts = [], [], []
        if keys:
            yield row()

    ordered = rows.repartitionByRange(partitions(docs.sparkSession), "key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``first``: the ids of all shards and blocks before each.

    The running total is over one row per shard.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("before"))
    return blocks.join(firsts, "shard").withColumn("first", F.col("before") + F.col("start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``key``, ``start`` (ids of all documents before it)
    and ``ids`` (its ids, the end id last, as little-endian unsigned 32-bit integers)."""
    blocks = _placed_blocks(spark, path).select("first", "bits", "n_ids", "keys", "ends", "payload")
    key_type = blocks.schema["keys"].dataType.elementType
    schema = T.StructType(
        [T.StructField("key", key_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())]
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                first, bits, n_ids, keys, ends, payload = (batch[c][i] for c in range(6))
                ids = unpack(payload.as_buffer(), bits.as_py(), n_ids.as_py())
                stops = ends.values.to_numpy()
                offsets = np.concatenate([[0], stops]).astype(np.int32) * np.int32(ID.itemsize)
                values = pa.Array.from_buffers(
                    pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                )
                starts = first.as_py() + np.concatenate([[0], stops[:-1]])
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(starts), values], names=schema.names)

    return blocks.mapInArrow(documents, schema)


def read_span(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of the whole file, from the blocks that hold them."""
    end = start + length
    hit = _placed_blocks(spark, path).where((F.col("first") < end) & (F.col("first") + F.col("n_ids") > start))
    parts = []
    for row in hit.select("first", "bits", "n_ids", "payload").orderBy("first").toLocalIterator():
        begin = max(0, start - row["first"])
        parts.append(unpack(row["payload"], row["bits"], min(row["n_ids"], end - row["first"]) - begin, begin))
    return np.concatenate(parts) if parts else np.empty(0, ID)
