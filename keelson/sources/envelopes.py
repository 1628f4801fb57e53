"""Base64-encoded JSON table exports ("envelopes"), decoded and checked on the cluster.

An envelope is one file whose content is Base64 of a UTF-8 JSON object with the column
names at ``meta.view.columns[].name`` and positional rows at ``data[][]``. Every step
runs as Spark expressions on the executors: one file is one value, so parallelism
comes from having many files, and no file passes through the driver.

Cells become text: JSON strings as they are, numbers and booleans as their JSON text,
``null`` as NULL and nested values as compact JSON text. Files are aligned by column
name, so headers may come in any order.

Spark's JSON functions rewrite numbers (``2.50`` becomes ``2.5``). So every number outside
a string is first turned into a string that starts with ``NUMBER_MARK``, a code point that
Unicode keeps out of exchanged text, and the mark is taken off the finished cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.common import broadcast_if_small
from keelson.operators.ranking import best_per_group

# Output columns and the header names they are taken from.
ENVELOPE_COLUMNS = {
    "sid": "sid",
    "id": "id",
    "position": "position",
    "created_at": "created_at",
    "created_meta": "created_meta",
    "updated_at": "updated_at",
    "updated_meta": "updated_meta",
    "meta": "meta",
    "year": "Year",
    "first_name": "First Name",
    "county": "County",
    "sex": "Sex",
    "count": "Count",
}
USUAL_HEADER = list(ENVELOPE_COLUMNS.values())

# Checks in the order they are applied; the first failing one is the file's status.
STATUSES = ("bad_base64", "bad_utf8", "bad_json", "no_header", "duplicate_header", "no_data", "bad_width")

# Rows and header entries are kept as raw JSON text first, so one malformed entry
# cannot blank out the whole list.
_ENVELOPE = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [T.StructField("view", T.StructType([T.StructField("columns", T.ArrayType(T.StringType()))]))]
            ),
        ),
        T.StructField("data", T.ArrayType(T.StringType())),
    ]
)
_ROW = T.ArrayType(T.StringType())

NUMBER_MARK = "\ufdd0"
# Everything up to the next number, whole strings included, then the number itself.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,\]}])"
)
# What Spark rewrites is a fraction, an exponent or a negative zero; most files hold none and need no marks.
_REWRITTEN = r"[\[,:]\s*+-?(?:[0-9]++[.eE]|0)"
_MARKED_NUMBER = f'"?{NUMBER_MARK}(-?[0-9][0-9.eE+-]*+)"?'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def decode_base64_lenient(content: Column) -> Column:
    """Bytes of Base64 text, ignoring characters outside ``A-Z a-z 0-9 + / =`` (line
    breaks included) with padding optional; NULL when the rest is not Base64."""
    cleaned = F.regexp_replace(content.cast("string"), r"[^A-Za-z0-9+/=]", "")
    core = F.regexp_replace(cleaned, r"=+$", "")
    well_formed = ~core.contains("=") & (F.length(core) % 4 != 1)
    return F.when(well_formed, F.try_to_binary(core, F.lit("base64")))


def utf8_text(data: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else NULL (never replaced)."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode(envelopes: DataFrame, content: str = "content") -> DataFrame:
    """Add ``n_bytes`` and ``json_text`` for every delivered file."""
    raw = decode_base64_lenient(F.col(content))
    return envelopes.withColumn("__bytes", raw).select(
        *[c for c in envelopes.columns if c != content],
        F.length("__bytes").cast("bigint").alias("n_bytes"),
        utf8_text(F.col("__bytes")).alias("json_text"),
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as ``path, modified_at, content``, read by the executors."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")


def _with_json_object(decoded: DataFrame) -> DataFrame:
    """Add ``__object``: the text with marked numbers if it is exactly one JSON object, else NULL.

    The text is read as the first element of a list that ends with a mark of its own, so
    whatever follows the object breaks the list or adds to it.
    """
    text = F.col("json_text")
    listed = F.concat(F.lit("["), _mark_numbers(text), F.lit(f',"{NUMBER_MARK}"]'))
    alone = (F.size("__parts") == 2) & (F.get("__parts", F.lit(1)) == NUMBER_MARK) & text.rlike(r"^\s*\{")
    return (
        decoded.withColumn("__parts", F.from_json(listed, _ROW, _STRICT))
        .withColumn("__object", F.when(alone, F.get("__parts", F.lit(0))))
        .drop("__parts")
    )


def _mark_numbers(text: Column) -> Column:
    marked = F.regexp_replace(text, F.lit(_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))
    return F.when(text.rlike(_REWRITTEN), marked).otherwise(text)


def row_cells(row: Column) -> Column:
    """Cells of one row's JSON text, numbers still marked (see :func:`unmarked`); NULL if it is not a JSON list."""
    return F.from_json(_mark_numbers(row), _ROW, _STRICT)


def unmarked(cell: Column) -> Column:
    """A cell as it was written in the file."""
    return F.when(cell.contains(NUMBER_MARK), F.regexp_replace(cell, _MARKED_NUMBER, "$1")).otherwise(cell)


def parse(decoded: DataFrame) -> DataFrame:
    """Add the parsed header names, raw rows and a ``status`` per file."""
    text = F.col("json_text")
    doc = F.from_json("__object", _ENVELOPE, _STRICT)
    is_object = F.col("__object").isNotNull()
    entries = doc["meta"]["view"]["columns"]
    names = F.transform(entries, lambda e: unmarked(F.get_json_object(e, "$.name")))
    rows = doc["data"]
    parsed = _with_json_object(decoded).select(
        *decoded.columns,
        is_object.alias("__is_object"),
        entries.alias("__entries"),
        names.alias("header"),
        rows.alias("__rows"),
        F.when(rows.isNotNull(), F.size(rows)).cast("bigint").alias("n_records"),
    )
    status = _status(
        F.col("n_bytes"), text, F.col("__is_object"), F.col("__entries"), F.col("header"), F.col("__rows")
    )
    return parsed.withColumn("status", status)


def _status(n_bytes: Column, text: Column, is_object: Column, entries: Column, names: Column, rows: Column) -> Column:
    # Widths depend on each row alone, so no whole-document expression is evaluated
    # once per row inside the lambda.
    widths = F.transform(rows, lambda r: F.size(F.from_json(r, _ROW, _STRICT)))
    uniform = (F.size(F.array_distinct(widths)) == 1) & ~F.exists(widths, lambda w: w.isNull() | (w < 0))
    widths_ok = uniform & (F.element_at(widths, 1) == F.size(names))
    return (
        F.when(n_bytes.isNull(), "bad_base64")
        .when(text.isNull(), "bad_utf8")
        .when(~is_object, "bad_json")
        .when(entries.isNull() | (F.size(entries) == 0) | F.exists(names, lambda n: n.isNull()), "no_header")
        .when(F.size(F.array_distinct(names)) < F.size(names), "duplicate_header")
        .when(rows.isNull() | (F.size(rows) == 0), "no_data")
        .when(~F.coalesce(widths_ok, F.lit(False)), "bad_width")
        .otherwise("ok")
    )


def distinct_deliveries(envelopes: DataFrame, path: str = "path", modified: str = "modified_at") -> DataFrame:
    """One row per delivery ``(path, modified_at)``; copies collapse map-side before the
    shuffle, so many copies of one file never meet in one task."""
    return envelopes.dropDuplicates([path, modified])


def delivery_status(envelopes: DataFrame, path: str = "path", modified: str = "modified_at") -> DataFrame:
    """Status, record count and header of every distinct delivery, with ``superseded``
    true when the same path was delivered again later.

    Every row is decoded and checked where it is read; only the small result columns
    are then de-duplicated and compared per path, so file contents are never shuffled.
    """
    parsed = parse(decode(envelopes)).select(
        path, modified, "n_bytes", "n_records", "status", "header", "__entries"
    )
    latest = F.max(modified).over(Window.partitionBy(path))
    return parsed.dropDuplicates([path, modified]).withColumn("superseded", F.col(modified) < latest)


def latest_deliveries(envelopes: DataFrame, path: str = "path", modified: str = "modified_at") -> DataFrame:
    """The newest delivery of every path, copies collapsed.

    The paths alone tell which were delivered more than once. Only the contents of those are shuffled.
    """
    again = broadcast_if_small(envelopes.groupBy(path).count().where("count > 1").select(path))
    newest = best_per_group(envelopes.join(again, path, "left_semi"), [path], [F.desc(modified)])
    return envelopes.join(again, path, "left_anti").unionByName(newest)


def header_columns(parsed: DataFrame) -> DataFrame:
    """One row per header entry of every file that has a header list."""
    return parsed.where(F.col("__entries").isNotNull()).select(
        "path", "modified_at", F.posexplode("header").alias("ordinal", "name")
    ).withColumn("ordinal", F.col("ordinal").cast("int"))


def rows_of(
    parsed: DataFrame, columns: dict[str, str] = ENVELOPE_COLUMNS, keys: tuple[str, ...] = ("path",)
) -> DataFrame:
    """Positional rows of accepted files as named text columns, aligned by header name;
    a column missing from a file's header is NULL.

    Rejected files contribute a NULL list to ``explode_outer`` instead of being filtered
    first, so the decode and parse are not pushed below the generator a second time.
    """
    positions = parsed.select(
        *keys,
        F.when(F.col("status") == "ok", F.col("__rows")).alias("__rows"),
        *[(F.array_position("header", F.lit(h)) - 1).cast("int").alias(f"__p_{i}") for i, h in enumerate(columns.values())],
    )
    exploded = (
        positions.select("*", F.explode_outer("__rows").alias("__row_text"))
        .where(F.col("__row_text").isNotNull())
        .withColumn("__row", F.from_json("__row_text", _ROW, _STRICT))
    )
    return exploded.select(
        *keys,
        *[F.when(F.col(f"__p_{i}") >= 0, unmarked(F.get("__row", F.col(f"__p_{i}")))).alias(out) for i, out in enumerate(columns)],
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected files with their reason."""
    return parsed.where(F.col("status") != "ok").select("path", "modified_at", F.col("status").alias("reason"))
