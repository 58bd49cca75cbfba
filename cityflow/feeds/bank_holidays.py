"""Bank holidays feed: a full daily snapshot of every division's calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    exists,
    flatten,
    map_entries,
    map_values,
    schema_of_variant,
    transform,
    when,
)

from cityflow.feeds.feed import (
    ValidationCheck,
    Feed,
    build_record_batch,
    repeat_for_each,
)
from cityflow.functions.text import null_if_empty
from cityflow.operators.quality import not_null
from cityflow.sources.catalog import RAW_BANK_HOLIDAYS


def _concat_arrays(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _extract_events(body: Column) -> Column:
    return _concat_arrays(map_values(body)["events"])


def _has_bunting(bunting: Column) -> Column:
    return when(bunting.isNull(), False).otherwise(bunting.try_cast("boolean"))


def _flatten(body: Column) -> Column:
    events = _extract_events(body)
    divisions = transform(
        map_entries(body),
        lambda entry: repeat_for_each(entry["value"]["events"], entry["key"]),
    )
    return build_record_batch(
        division=_concat_arrays(divisions),
        title=events["title"],
        holiday_date=events["date"],
        notes=transform(events["notes"], null_if_empty),
        bunting=transform(events["bunting"], _has_bunting),
    )


def _validation_checks(body: Column, records: Column) -> list[ValidationCheck]:
    bunting_types = transform(_extract_events(body)["bunting"], schema_of_variant)
    has_invalid_type = exists(
        bunting_types, lambda dtype: ~dtype.isin("BOOLEAN", "VOID")
    )
    return [
        ValidationCheck(
            has_invalid_type, "wrong_shape", "a bunting is not true or false"
        )
    ]


BANK_HOLIDAYS = Feed(
    name="bank_holidays",
    table=RAW_BANK_HOLIDAYS,
    source="gov-uk-bank-holidays",
    # bunting must be a variant to distinguish a missing field (false) from a JSON null (unknown).
    body_type="""map<string, struct<events: array<struct<
        title: string,
        date: string,
        notes: string,
        bunting: variant>>>>""",
    flatten=_flatten,
    faults=_validation_checks,
    rules=not_null("division", "title", "holiday_date"),
)
