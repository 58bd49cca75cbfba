"""The feed definition and shared helpers for flattening and validating payloads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    size,
    struct,
)

from cityflow.operators.quality import Rule
from cityflow.sources.table import TableSpec


@dataclass(frozen=True)
class ValidationCheck:
    """A check on a successfully parsed response, which fails when ``applies`` is true."""

    applies: Column
    cause: str
    detail: str
    field: str | None = None


@dataclass(frozen=True)
class Feed:
    """Configuration for converting a provider's responses into raw table records.

    Attributes:
        name: the value of the ``feed`` column in this feed's responses.
        source: the provider tag written to each record's ``_source`` column.
        body_type: the payload schema as a DDL string, limited to the fields that are used.
        flatten: converts the parsed body to a record batch (see ``build_record_batch``) with the
            table's columns. A value that can't be cast to its column's type is still checked by
            the rules, and is stored as null.
        rules: quality rules that every record must pass for the daily load to accept the response.
        faults: returns additional validation checks for a body and its records, in priority order.
        any_value_in: string fields that accept any JSON value, because ``flatten`` validates them.
        replaces_stored: whether to upsert; otherwise the first record for each key is kept.
    """

    name: str
    table: TableSpec
    source: str
    body_type: str
    flatten: Callable[[Column], Column]
    rules: tuple[Rule, ...]
    faults: Callable[[Column, Column], Iterable[ValidationCheck]] = (
        lambda body, records: ()
    )
    any_value_in: tuple[str, ...] = ()
    replaces_stored: bool = False

    @property
    def records_column(self) -> str:
        """The name of the column that holds this feed's records in parsed responses."""
        return f"{self.name}_records"

    @property
    def payload_columns(self) -> list[str]:
        """The columns produced by ``flatten``: all table columns except ingestion metadata."""
        return [
            name
            for name in self.table.columns
            if name not in ("ingested_at", "_source")
        ]


def build_record_batch(**columns: Column) -> Column:
    """Build a columnar batch of a response's records: a struct of equal-length arrays."""
    arrays = (coalesce(values, array()).alias(name) for name, values in columns.items())
    return struct(*arrays)


def repeat_for_each(items: Column, value: Column) -> Column:
    """Return an array that repeats ``value`` once per element of ``items``."""
    return array_repeat(value, array_size(items))


def truncate_to_times(series: Column, times: Column) -> Column:
    """Truncate ``series`` to the length of ``times``."""
    return F.slice(series, 1, array_size(times))


def parse_failure_check(
    field: str, raw_values: Column, parsed_values: Column
) -> ValidationCheck:
    """Build a check that fails if any non-null string in ``raw_values`` was parsed as null."""
    has_parse_failure = size(array_compact(raw_values)) > size(
        array_compact(parsed_values)
    )
    return ValidationCheck(
        has_parse_failure, "bad_value", f"a text in {field} can't be parsed", field
    )


def hourly_validation_checks(
    hourly: Column,
    measures: Sequence[str],
    parsed_times: Column,
    may_omit: bool = False,
) -> Iterator[ValidationCheck]:
    """Yield checks for missing fields, short measure arrays and unparseable timestamps."""
    yield ValidationCheck(
        hourly.isNull(), "missing_field", "hourly is absent", "hourly"
    )
    for name in ("time", *(() if may_omit else measures)):
        yield ValidationCheck(
            hourly[name].isNull(), "missing_field", f"{name} is absent", name
        )
    for name in measures:
        is_short = array_size(hourly[name]) < array_size(hourly["time"])
        yield ValidationCheck(
            is_short, "short_array", f"{name} has fewer entries than time", name
        )
    yield parse_failure_check(
        "time", hourly["time"], truncate_to_times(parsed_times, hourly["time"])
    )
