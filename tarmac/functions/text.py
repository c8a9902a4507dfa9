"""Text cleaning, whole-string pattern tests and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(column: Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only); blank becomes null."""
    trimmed = F.trim(column)
    return F.when(trimmed != F.lit(""), trimmed)


def whole_match(column: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern``.

    Anchored with ``\\z`` rather than ``$`` so a trailing newline does not
    slip through (``$`` also matches before a final line break).
    """
    return column.rlike(f"^(?:{pattern})\\z")


def sha256_hex(column: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(column, 256)
