"""Change-detection fingerprints for versioned rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between tracked values before hashing.
FINGERPRINT_SEPARATOR = "||"


def row_fingerprint(*cols: str | Column, sep: str = FINGERPRINT_SEPARATOR) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined by ``sep``.

    NULLs are skipped and the separator is not escaped, so ``(a, NULL, b)`` and
    ``(a, b, NULL)`` collide; use a column-wise comparison where that matters.
    """
    return F.sha2(F.concat_ws(sep, *cols), 256)
