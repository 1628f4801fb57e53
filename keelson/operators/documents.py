"""Normalise nested order documents into flat customer, order and item rows.

Embedded objects may be maps (as a document store exports them) or structs (as
Spark's JSON reader infers them). Map keys match case-sensitively and a missing key
gives NULL; a field missing from a struct schema also gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.numbers import price_value, valid_price, valid_quantity
from keelson.functions.times import strip_spaces

CUSTOMER_FIELDS = {"customer_id": "customer_id", "customer_name": "name", "customer_email": "email"}
ITEM_FIELDS = {"product_id": "product_id", "product_name": "product_name", "price": "price", "quantity": "quantity"}


def _lookup(obj: Column, dtype: T.DataType, key: str) -> Column:
    if isinstance(dtype, T.MapType):
        return F.try_element_at(obj, F.lit(key))
    if isinstance(dtype, T.StructType):
        if key in dtype.fieldNames():
            return obj.getField(key)
        return F.lit(None).cast("string")
    raise TypeError(f"expected a map or a struct, got {dtype.simpleString()}")


def nested_field(df: DataFrame, column: str, key: str) -> Column:
    """Value of ``key`` inside the embedded object ``column`` (map or struct)."""
    return _lookup(F.col(column), df.schema[column].dataType, key)


def _element_type(df: DataFrame, array_col: str) -> T.DataType:
    dtype = df.schema[array_col].dataType
    if not isinstance(dtype, T.ArrayType):
        raise TypeError(f"{array_col} is not an array")
    return dtype.elementType


def doc_customers(docs: DataFrame, column: str = "customer", fields: dict[str, str] = CUSTOMER_FIELDS) -> DataFrame:
    """The embedded customer of every document, one row per document (no de-duplication)."""
    return docs.select(*[nested_field(docs, column, key).cast("string").alias(out) for out, key in fields.items()])


def doc_orders(docs: DataFrame, column: str = "customer") -> DataFrame:
    """Every document's order header with its customer key."""
    return docs.select("order_id", "order_date", nested_field(docs, column, "customer_id").cast("string").alias("customer_id"))


def doc_order_items(
    docs: DataFrame, array_col: str = "items", keys: tuple[str, ...] = ("order_id",), fields: dict[str, str] = ITEM_FIELDS
) -> DataFrame:
    """One row per element of the item list with its parent keys; a NULL or empty list
    gives no rows and a NULL element gives one row of NULL fields."""
    exploded = docs.select(*keys, F.explode(array_col).alias("__item"))
    etype = _element_type(docs, array_col)
    return exploded.select(
        *keys, *[_lookup(F.col("__item"), etype, key).cast("string").alias(out) for out, key in fields.items()]
    )


def item_count(docs: DataFrame, array_col: str = "items") -> Column:
    """Number of elements, NULL elements included; 0 for a NULL list."""
    return F.when(F.col(array_col).isNull(), F.lit(0)).otherwise(F.size(array_col)).cast("bigint")


def usable_item(docs: DataFrame, array_col: str = "items"):
    """Predicate on one list element: price and quantity both valid."""
    etype = _element_type(docs, array_col)

    def check(x: Column) -> Column:
        price = _lookup(x, etype, "price").cast("string")
        qty = _lookup(x, etype, "quantity").cast("string")
        return valid_price(price) & valid_quantity(qty)

    return check


def item_value(docs: DataFrame, array_col: str = "items"):
    """Function of one list element: price times quantity (NULL when either is invalid).

    The quantity is taken as a DOUBLE, so one beyond the range of BIGINT still counts.
    """
    etype = _element_type(docs, array_col)

    def value(x: Column) -> Column:
        quantity = _lookup(x, etype, "quantity").cast("string")
        return price_value(_lookup(x, etype, "price").cast("string")) * F.when(
            valid_quantity(quantity), strip_spaces(quantity).cast("double")
        )

    return value


def order_value(docs: DataFrame, array_col: str = "items") -> Column:
    """Sum of price times quantity over the usable items of each document; 0 when there are none."""
    values = F.transform(F.filter(array_col, usable_item(docs, array_col)), item_value(docs, array_col))
    return F.coalesce(F.aggregate(values, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))


def item_problem(docs: DataFrame, array_col: str = "items"):
    """First problem of one list element, NULL when it is usable."""
    etype = _element_type(docs, array_col)

    def problem(x: Column) -> Column:
        return (
            F.when(x.isNull(), "null_item")
            .when(_lookup(x, etype, "product_id").isNull(), "no_product_id")
            .when(~valid_price(_lookup(x, etype, "price").cast("string")), "bad_price")
            .when(~valid_quantity(_lookup(x, etype, "quantity").cast("string")), "bad_quantity")
        )

    return problem
