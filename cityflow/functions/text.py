"""Text cleaning, tokenization and numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace, when


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def words(text: Column, min_length: int) -> Column:
    """Extract lowercase words of at least ``min_length`` Unicode letters, in order."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)


def digits_only(text: Column) -> Column:
    """Return the string if it has only ASCII digits (no signs or spaces), otherwise null."""
    return when(text.rlike(r"\A\d+\z"), text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null for other input, such as ``NaN`` or ``1d``."""
    is_decimal = text.rlike(
        r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
    )
    return when(is_decimal, text.try_cast("double"))
