"""JSON Lines order exports parsed under a declared schema.

A line is accepted when it is a JSON object whose ``order_id`` is a JSON string.
Everything else (truncated or invalid JSON, empty lines, ``null``, arrays, objects
without a text ``order_id``) is rejected with the raw text kept for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField(
            "customer",
            T.StructType(
                [
                    T.StructField("customer_id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("email", T.StringType()),
                ]
            ),
        ),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

# Parsing schema: quantity is read as raw JSON text first, so a whole number and a
# text of digits both become BIGINT and anything else NULL.
_PARSE = T.StructType(
    [
        *ORDER.fields[:3],
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType([*ITEM.fields[:3], T.StructField("quantity", T.StringType())])
            ),
        ),
    ]
)


# A code point that Unicode keeps out of exchanged text.
_MARK = "\ufdd0"


def _only_value(line: Column) -> Column:
    """True when ``line`` holds exactly one JSON value, NULL or false otherwise.

    The JSON parser stops after the first value and ignores what follows. As the first of two
    elements of an array, a value with anything after it no longer parses to those two.
    """
    pair = F.from_json(F.concat(F.lit("["), line, F.lit(f',"{_MARK}"]')), "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == _MARK)


def _order_id(line: Column) -> Column:
    """The ``order_id`` as a variant, which keeps its JSON type; the last one where the key is repeated."""
    return F.from_json(line, "order_id variant")["order_id"]


def accepted(line: Column) -> Column:
    """True when ``line`` is a JSON object with a text ``order_id``."""
    is_object = F.json_object_keys(line).isNotNull()
    return F.coalesce(_only_value(line) & is_object & (F.schema_of_variant(_order_id(line)) == "STRING"), F.lit(False))


def _quantity(x: Column) -> Column:
    return F.when(x["quantity"].rlike(r"^-?[0-9]+$"), x["quantity"].try_cast("bigint"))


def parse_feed(feed: DataFrame, line_col: str = "line", carry: tuple[str, ...] = ("file_name", "exported_at", "line_no")) -> DataFrame:
    """Add ``__ok`` and the parsed order fields to every feed line."""
    parsed = F.from_json(F.col(line_col), _PARSE)
    items = F.transform(
        parsed["items"],
        lambda x: F.when(
            x.isNotNull(),
            F.struct(
                x["product_id"].alias("product_id"),
                x["product_name"].alias("product_name"),
                x["price"].alias("price"),
                _quantity(x).alias("quantity"),
            ),
        ),
    )
    return feed.select(
        *carry,
        F.col(line_col),
        accepted(F.col(line_col)).alias("__ok"),
        parsed["order_id"].alias("order_id"),
        parsed["order_date"].alias("order_date"),
        parsed["customer"].alias("customer"),
        items.cast(T.ArrayType(ITEM)).alias("items"),
    )


def accepted_orders(parsed: DataFrame, carry: tuple[str, ...] = ("file_name", "exported_at", "line_no")) -> DataFrame:
    """Accepted lines as typed order rows with their export position."""
    return parsed.where("__ok").select(*carry, "order_id", "order_date", "customer", "items")


def rejection_reason(line: Column) -> Column:
    """Why a line is not accepted (NULL for accepted lines)."""
    order_id = _order_id(line)
    return (
        F.when(line.isNull() | (F.trim(line) == ""), "empty")
        .when(~F.coalesce(_only_value(line), F.lit(False)), "invalid_json")
        .when(F.json_object_keys(line).isNull(), "not_an_object")
        .when(order_id.isNull() | F.is_variant_null(order_id), "no_order_id")
        .when(F.schema_of_variant(order_id) != F.lit("STRING"), "order_id_not_text")
    )


def rejected_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected lines with their position, raw text and reason, for the quarantine."""
    return parsed.where(~F.col("__ok")).select(
        "file_name", "line_no", F.col(line_col).alias("raw_text"), rejection_reason(F.col(line_col)).alias("reason")
    )
