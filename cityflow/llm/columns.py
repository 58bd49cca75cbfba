"""Helpers to avoid name collisions with a caller's columns, plus shared column expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)


def pack_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a struct named ``row`` and add the given temporary columns."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(struct("*").alias("row"), *aliased)


def unpack_row(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the result columns, replacing any with the same name."""
    row = reduce(
        lambda acc, result: acc.withField(*result), results.items(), col("row")
    )
    return rows.select(row.alias("row")).select("row.*")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it collides with no existing column, ignoring case."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs; chain ``otherwise`` to set a default."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def regex_alternation(patterns: Iterable[str]) -> str:
    """Combine the patterns into a non-capturing alternation that tries them in order."""
    return f"(?:{'|'.join(patterns)})"


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count tokens separated by ASCII whitespace; return 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")
