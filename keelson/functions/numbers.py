"""Validation and conversion of numbers carried as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.times import strip_spaces

# Digits, optionally one '.' followed by digits.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
WHOLE_PATTERN = r"^[0-9]+$"


def valid_price(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number such as ``12`` or ``12.50``."""
    return F.coalesce(strip_spaces(text).rlike(PRICE_PATTERN), F.lit(False))


def price_value(text: Column) -> Column:
    """The price as DOUBLE when valid, else NULL."""
    return F.when(valid_price(text), strip_spaces(text).cast("double"))


def valid_quantity(text: Column) -> Column:
    """True when the trimmed text is digits with a value of at least 1."""
    s = strip_spaces(text)
    return F.coalesce(s.rlike(WHOLE_PATTERN) & s.rlike("[1-9]"), F.lit(False))


def quantity_value(text: Column) -> Column:
    """The quantity as BIGINT when valid, else NULL."""
    return F.when(valid_quantity(text), strip_spaces(text).try_cast("bigint"))


def text_to_number(text: Column) -> Column:
    """Read text as DOUBLE the way SQL's implicit cast does; under ANSI mode a
    non-number fails the query rather than turning into NULL."""
    return text.cast("double")
