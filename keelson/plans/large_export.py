"""Load one Base64 JSON export that is larger than the memory of any task.

Spark deals the file out by byte ranges. Base64 is put together again in slices of whole groups of four characters, so that each
slice decodes alone, and ``json_bytes`` finds the rows in the decoded slices. What reaches the Spark driver is a few numbers for
each slice (about a megabyte) and whatever the file holds beside its rows, such as its header.

This is the only loader that runs Python on the executors: Spark's own functions cannot follow brackets through a text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.plans.exports import table_columns
from keelson.sources import envelopes as env
from keelson.sources import json_bytes
from keelson.sources.tables import write_table

# Any Base64 of JSON is full of this character, which encodes a blank or quote. So it ends a record even where the file has no lines.
_SEPARATOR = "I"
_NOT_BASE64 = bytes(set(range(256)) - set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
_SLICE_CHARS = 1 << 20  # a multiple of four
_SLICE_BYTES = _SLICE_CHARS // 4 * 3
_TOKEN = re.compile(rb'"(?:[^"\\]|\\.)*"|[\[\]{}:,]|[^\s"\[\]{}:,]+', re.S)


def _decoded_slices(spark: SparkSession, path: str) -> DataFrame:
    """``slice``, its number, and ``data``, its bytes, of the decoded file; an error if it is not Base64."""
    text = spark.read.option("lineSep", _SEPARATOR).text(path).select("value", "_metadata.file_block_start", "_metadata.file_size")
    counted = text.select(
        "file_block_start",
        "file_size",
        F.monotonically_increasing_id().alias("id"),
        F.octet_length("value").alias("bytes"),
        F.regexp_replace("value", "[^A-Za-z0-9+/=]", "").alias("base64"),
    )
    padded = F.col("base64").contains("=")
    blocks = (
        counted.groupBy("file_block_start", "file_size")
        .agg(
            F.sum(F.length(F.translate("base64", "=", "")) + 1).alias("chars"),
            F.sum(F.col("bytes") + 1).alias("bytes"),
            F.count_if(padded).alias("padded"),
            F.max(F.struct("id", padded.alias("any"), F.col("base64").rlike("=[^=]").alias("inner"))).alias("last"),
        )
        .orderBy("file_block_start")
        .collect()
    )
    if not blocks:
        raise ValueError(f"{path}: bad_json")
    # A separator was counted after every record; the last record has one only if the file ends with it.
    ends_with_separator = sum(b["bytes"] for b in blocks) == blocks[0]["file_size"]
    total = sum(b["chars"] for b in blocks) - (not ends_with_separator)
    last = blocks[-1]["last"]
    if sum(b["padded"] for b in blocks) > (last["any"] and not ends_with_separator) or last["inner"] or total % 4 == 1:
        raise ValueError(f"{path}: bad_base64")
    begins = dict(zip((b["file_block_start"] for b in blocks), itertools.accumulate((b["chars"] for b in blocks), initial=0), strict=False))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict[int, int] = {}
        for batch in batches:
            ranges = batch["file_block_start"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)]
            for a, b in itertools.pairwise(edges):
                if a == b:
                    continue
                block = int(ranges[a])
                values = batch["value"].slice(a, b - a).cast(pa.binary()).to_pylist()
                chars = b"".join(v + _SEPARATOR.encode() for v in values).translate(None, _NOT_BASE64)
                begin = at.get(block, begins[block])
                at[block] = begin + len(chars)
                chars = chars[: max(total - begin, 0)]
                cuts = [begin, *range(begin - begin % _SLICE_CHARS + _SLICE_CHARS, begin + len(chars), _SLICE_CHARS), begin + len(chars)]
                parts = [chars[x - begin : y - begin].decode() for x, y in itertools.pairwise(cuts)]
                yield pa.RecordBatch.from_pydict({"slice": [x // _SLICE_CHARS for x in cuts[:-1]], "at": cuts[:-1], "chars": parts})

    parts = text.select("value", "file_block_start").mapInArrow(cut, "slice long, at long, chars string")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "chars"))), lambda part: part.chars), "")
    return parts.groupBy("slice").agg(F.unbase64(joined).alias("data"))


def _begins(slices: DataFrame) -> dict[int, tuple[int, int]]:
    """How each slice begins: inside a string or not, and at which depth of brackets."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for number, data in zip(batch["slice"].to_pylist(), batch["data"].to_pylist(), strict=True):
                ways = [json_bytes.structure(data, begin) for begin in range(3)]
                found.append({"slice": number, "ends": [w.end for w in ways], "steps": [int(w.after[-1]) for w in ways]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("slice", pa.int64()), ("ends", pa.list_(pa.int64())), ("steps", pa.list_(pa.int64()))]))

    begins, state, depth = {}, json_bytes.OUTSIDE, 0
    for row in slices.mapInArrow(sums, "slice long, ends array<long>, steps array<long>").orderBy("slice").toLocalIterator():
        begins[row["slice"]] = state, depth
        depth, state = depth + row["steps"][state], row["ends"][state]
    return begins


def _data_range(slices: DataFrame, begins: dict[int, tuple[int, int]]) -> tuple[int, int] | None:
    """The places just after the bracket that opens the list ``data`` of the outermost object, and of the one that closes it."""

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["slice"].to_pylist(), batch["data"].to_pylist(), strict=True):
                text, at = json_bytes.outline(data, *begins[number])
                if text:
                    places = (at + number * _SLICE_BYTES).astype(np.int64).tobytes()
                    yield pa.RecordBatch.from_pydict({"slice": [number], "text": [text], "places": [places]})

    found = slices.mapInArrow(outlines, "slice long, text binary, places binary").orderBy("slice").collect()
    places = np.frombuffer(b"".join(row["places"] for row in found), np.int64)
    tokens = list(_TOKEN.finditer(b"".join(row["text"] for row in found)))
    words = [token.group() for token in tokens]
    named = [i for i in range(1, len(words) - 3) if words[i : i + 4] == [b'"data"', b":", b"[", b"]"] and words[i - 1] in (b"{", b",")]
    return (int(places[tokens[named[-1] + 2].start()]) + 1, int(places[tokens[named[-1] + 3].start()])) if named else None


def load_large_export(spark: SparkSession, path: str, output_root: str) -> DataFrame:
    """Load the single export file at ``path`` and return its rows as written to ``output_root/rows``.

    ``row_no`` counts the rows from 1; the other columns hold their cells as text under the header's names. A file that
    any check of ``keelson.sources.envelopes`` rejects raises an error that names the check, and no rows are delivered.
    """
    slices = spark.read.parquet(write_table(_decoded_slices(spark, path), f"{output_root}/decoded"))
    begins = _begins(slices)
    found = _data_range(slices, begins)
    if found is None:
        # Without a list of rows the file is small or damaged; the usual checks tell which.
        raise ValueError(f"{path}: no_data or bad_json")
    first, last = found

    def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["slice"].to_pylist(), batch["data"].to_pylist(), strict=True):
                base = number * _SLICE_BYTES
                pieces = json_bytes.rows(data, *begins[number], first - base, min(last - base, len(data)))
                # One row without text tells what the slice holds.
                numbers, texts, whole, starts, marks = ([], [], [], -1, "") if pieces is None else (pieces.numbers, pieces.texts, pieces.whole, pieces.starts, pieces.marks)
                n = len(numbers)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * (n + 1), pa.int64()),
                        pa.array([*numbers, starts], pa.int64()),
                        pa.array([*texts, None], pa.binary()),
                        pa.array([*whole, None], pa.bool_()),
                        pa.array([None] * n + [marks], pa.string()),
                    ],
                    names=["slice", "number", "text", "whole", "marks"],
                )

    cut = slices.mapInArrow(cut_rows, "slice long, number long, text binary, whole boolean, marks string")
    pieces = spark.read.parquet(write_table(cut, f"{output_root}/pieces"))
    sums = pieces.where("marks IS NOT NULL").select("slice", F.col("number").alias("starts"), "marks").orderBy("slice").collect()
    marks = "".join(row["marks"] for row in sums if row["marks"])
    # Each slice gives its first and last mark, so marks of one slice may repeat, but not those where two slices meet.
    edges = [row["marks"] for row in sums if row["marks"]]
    if any(row["starts"] < 0 for row in sums) or any(a[-1] == b[0] for a, b in itertools.pairwise(edges)) or marks[:1] == "," or marks[-1:] == ",":
        raise ValueError(f"{path}: bad_json or bad_width")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spark.createDataFrame([(row["slice"], row["starts"]) for row in sums], "slice long, starts long")
    offsets = offsets.select("slice", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("before"))
    numbered = pieces.where("marks IS NULL").join(F.broadcast(offsets), "slice").withColumn("row_no", F.col("before") + F.col("number"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("slice", "text"))), lambda part: part.text)
    split = numbered.where("NOT whole").groupBy("row_no").agg(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("text"))
    texts = numbered.where("whole").select("row_no", "text").unionByName(split)

    header = _checked_header(spark, path, slices, texts, first, last)
    columns = table_columns([*header, "row_no"])
    del columns["row_no"]
    cells = env.row_cells(F.when(F.is_valid_utf8(F.col("text").cast("string")), F.col("text").cast("string")))
    refused = F.raise_error(F.concat(F.lit(f"{path}: bad_utf8, bad_json or bad_width in row "), F.col("row_no").cast("string")))
    checked = texts.withColumn("cells", cells).withColumn("cells", F.when(F.size("cells") == len(header), F.col("cells")).otherwise(refused))
    by_name = {name: column for column, name in columns.items()}
    loaded = checked.select("row_no", *[env.unmarked(F.get("cells", F.lit(i))).alias(by_name[name]) for i, name in enumerate(header)])
    return spark.read.parquet(write_table(loaded, f"{output_root}/rows"))


def _checked_header(spark: SparkSession, path: str, slices: DataFrame, texts: DataFrame, first: int, last: int) -> list[str]:
    """The header names, after the usual checks of the file with its first row alone."""
    base = F.col("slice") * _SLICE_BYTES
    size = F.length("data")
    left = F.least(F.greatest(F.lit(first) - base, F.lit(0)), size).cast("int")
    right = F.least(F.greatest(F.lit(last) - base, F.lit(0)), size).cast("int")
    around = slices.where((left > 0) | (right < size)).select("slice", F.substring("data", F.lit(1), left).alias("left"), F.substring("data", right + 1, size).alias("right"))
    rest = around.orderBy("slice").collect()
    row = texts.where("row_no = 1").first()
    small = b"".join(r["left"] for r in rest) + (row["text"] if row else b"") + b"".join(r["right"] for r in rest)
    one = spark.createDataFrame([(len(small), bytearray(small))], "n_bytes long, data binary")
    checked = env.parse(one.select("n_bytes", env.utf8_text(F.col("data")).alias("json_text"))).select("status", "header").first()
    if checked["status"] != "ok":
        raise ValueError(f"{path}: {checked['status']}")
    return checked["header"]
