"""Data quality rules and checks for a single response's records or an entire table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from cityflow.functions.binding import let
from cityflow.operators.relational import broadcast_if_small
from cityflow.sources.scratch import materialize

# Schema of one rule violation: the rule kind and the count, min and max of the invalid values.
VIOLATION_TYPE = """struct<
    reason: string,
    column_name: string,
    bad_records: bigint,
    lowest: double,
    highest: double,
    message: string>"""


@dataclass(frozen=True)
class NotNull:
    """Require a column to be non-null. Empty strings pass."""

    kind: ClassVar[str] = "null"
    column: str

    @property
    def complaint(self) -> str:
        return "null(s)"

    def broken_by(self, value: str) -> str:
        """Return a SQL predicate that is true when ``value`` violates the rule."""
        return f"{value} IS NULL"


@dataclass(frozen=True)
class InRange:
    """Require values to be within inclusive bounds. Null passes and NaN fails."""

    kind: ClassVar[str] = "range"
    column: str
    low: float
    high: float

    @property
    def complaint(self) -> str:
        return f"value(s) outside [{float(self.low)}, {float(self.high)}]"

    def broken_by(self, value: str) -> str:
        """Return a SQL predicate that is true when ``value`` violates the rule."""
        return f"{value} < {self.low}D OR {value} > {self.high}D"

    def is_met(self) -> Column:
        """Return a predicate matching rows with a non-null value within the bounds."""
        return col(self.column).between(self.low, self.high)

    def valid_value(self) -> Column:
        """Return the column with out-of-range values replaced by null."""
        return when(self.is_met(), col(self.column))


Rule = NotNull | InRange


def not_null(*columns: str) -> tuple[NotNull, ...]:
    return tuple(map(NotNull, columns))


def find_batch_violations(batch_col: str, rules: Sequence[Rule]) -> Column:
    """Return a batch's violations, in rule order, as an array of ``VIOLATION_TYPE``.

    ``batch_col`` names a struct column with one array of values per record column.
    """

    def build_violation_sql(rule: Rule) -> str:
        values = f"`{batch_col}`.`{rule.column}`"
        numeric_values = "array()"
        if isinstance(rule, InRange):
            values = f"CAST({values} AS array<double>)"
            numeric_values = "bad"
        invalid_values = f"filter({values}, value -> {rule.broken_by('value')})"
        message = f"concat('{rule.column}: ', size(bad), ' {rule.complaint}')"
        entry = f"""struct(
            '{rule.kind}', '{rule.column}', size(bad),
            array_min({numeric_values}), array_max({numeric_values}), {message})"""
        return let(
            "bad",
            invalid_values,
            f"if(size(bad) = 0, NULL, CAST({entry} AS {VIOLATION_TYPE}))",
        )

    violations = expr(
        f"array_compact(array({', '.join(map(build_violation_sql, rules))}))"
    )
    return violations.cast(f"array<{VIOLATION_TYPE}>")


def messages_of(violations_col: str, kind: str) -> Column:
    """Extract the messages for one rule kind from an array of ``VIOLATION_TYPE``."""
    return expr(
        f"filter(`{violations_col}`, violation -> violation.reason = '{kind}').message"
    )


def count_batch_duplicate_keys(batch_col: str, key: Sequence[str]) -> Column:
    """Count a batch's duplicates (records minus distinct keys), treating nulls as equal.

    See ``find_batch_violations`` for the batch format. Sorting makes duplicates adjacent, whereas
    ``array_distinct`` would compare all pairs of structs.
    """
    key_arrays = ", ".join(f"`{batch_col}`.`{column}`" for column in key)
    duplicates = "filter(sorted, (key, index) -> key <=> get(sorted, index - 1))"
    return expr(
        let("sorted", f"sort_array(arrays_zip({key_arrays}))", f"size({duplicates})")
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with ``violations`` and ``total_rows`` counts, using a single scan."""
    rule_structs = (f"""named_struct(
            'rule', '{rule.kind}',
            'column_name', '{rule.column}',
            'violations', count_if({rule.broken_by(f"`{rule.column}`")}),
            'total_rows', count(*))""" for rule in rules)
    return df.selectExpr(f"inline(array({', '.join(rule_structs)}))")


def count_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicates (rows minus distinct keys), treating nulls as equal.

    The result has the same schema as ``count_violations``.
    """
    total_rows = coalesce(F.sum("count"), lit(0))
    return (
        df.groupBy(*key)
        .count()
        .select(
            lit("duplicate_key").alias("rule"),
            lit("*").alias("column_name"),
            (total_rows - count("*")).alias("violations"),
            total_rows.alias("total_rows"),
        )
    )


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with the null column in ``column_name``."""
    any_null = lit(False)
    for column in columns:
        any_null |= col(column).isNull()
    null_columns = array(*(when(col(column).isNull(), column) for column in columns))
    return df.filter(any_null).select(
        explode(array_compact(null_columns)).alias("column_name"), "*"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicated non-null values with their ``row_count``."""
    counts = (
        df.dropna(subset=[column]).groupBy(column).agg(count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


def describe_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Extend ``find_duplicate_values`` with ``distinct_rows``, which is 1 for exact duplicates.

    Duplicate values are found from the single column first, so only their rows are compared in full.
    """
    duplicate_values = broadcast_if_small(
        materialize(find_duplicate_values(df, column).select(column))
    )
    variants = (
        df.join(duplicate_values, column, "left_semi").groupBy(*df.columns).count()
    )
    return variants.groupBy(column).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
