"""Strict parsing of manually entered text, with no trimming or coercion of malformed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(text: Column, pattern: str) -> Column:
    """Check that the entire text matches the pattern. A trailing newline fails the match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_not_blank(text: Column) -> Column:
    """Check that the text is non-null and contains a character other than a space."""
    return text.isNotNull() & (F.trim(text) != "")


def whole_number(text: Column, kind: str = "int", digits: int = 9) -> Column:
    """Parse up to ``digits`` ASCII digits as an integer, returning null for any other text."""
    return F.when(full_match(text, f"[0-9]{{1,{digits}}}"), text.try_cast(kind))


def decimal_number(text: Column) -> Column:
    """Parse up to nine ASCII digits and an optional fraction as a double, or return null."""
    return F.when(full_match(text, r"[0-9]{1,9}(?:\.[0-9]+)?"), text.try_cast("double"))
