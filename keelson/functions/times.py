"""Parsing of local date and time text into zone-free values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then a space or 'T', then HH:mm with optional :ss.
LOCAL_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(?::(\d{2}))?$"
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).cast("int")


def _local_time(text: Column) -> Column:
    """The time in ``text`` that matches the pattern, whose parts have fixed places."""

    def part(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).cast("int")

    seconds = F.when(F.substring(text, 17, 1) == ":", part(18)).otherwise(F.lit(0))
    # Seconds of 60 would roll into the next minute; they are not a real time.
    return F.when(
        seconds < 60,
        F.try_make_timestamp_ntz(part(1, 4), part(6), part(9), part(12), part(15), seconds.cast("decimal(16,6)")),
    )


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ T]HH:mm[:ss]`` into TIMESTAMP_NTZ; NULL when the text does not
    match or is not a real calendar time (no exception under ANSI mode)."""
    stripped = strip_spaces(text)
    # Stripping costs more than all the rest, and hardly any text needs it.
    return F.when(text.rlike(LOCAL_TIME_PATTERN), _local_time(text)).when(
        stripped.rlike(LOCAL_TIME_PATTERN), _local_time(stripped)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse exact ``yyyy-MM-dd`` text into a DATE, NULL when it is not a real date."""
    stamp = F.try_make_timestamp_ntz(
        _group(text, ISO_DATE_PATTERN, 1),
        _group(text, ISO_DATE_PATTERN, 2),
        _group(text, ISO_DATE_PATTERN, 3),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(ISO_DATE_PATTERN), stamp.cast("date"))


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is exactly a valid ``yyyy-MM-dd`` calendar date."""
    return F.coalesce(parse_iso_date(text).isNotNull(), F.lit(False))


def truncate_to_hour(ts: Column) -> Column:
    """Start of the clock hour of a TIMESTAMP_NTZ, staying zone-free (``date_trunc``
    would return a zoned timestamp that depends on the session time zone)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0).cast("decimal(16,6)")
    )
