"""Parse, validate and flatten responses into records.

A response is accepted or rejected as a whole, so its records stay in a single row, as one array
per column, until validation is complete. All feeds are processed in one scan, each payload is
parsed once, and validation requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from cityflow.feeds.feed import ValidationCheck, Feed
from cityflow.functions.documents import parse_json_strict
from cityflow.operators import quality
from cityflow.session import ensure_parallelism

# Run log statuses: loaded, rejected by a quality rule, and failed (request error or bad payload).
SUCCESS = "success"
REJECTED = "warning"
FAILED = "failed"
HTTP_OK = 200


class _FeedExpressions(NamedTuple):
    """A feed's column expressions, each depending on columns produced by the preceding ones."""

    body: Column
    records: Column
    fault: Column
    report: Column


def _body_column(feed: Feed) -> str:
    return f"{feed.name}_body"


@cache
def _steps(feed: Feed) -> _FeedExpressions:
    """Build a feed's expressions, cached for reuse across micro-batches; null for other feeds."""
    body = col(_body_column(feed))
    records = col(feed.records_column)
    should_parse = (col("feed") == feed.name) & (col("http_status") == HTTP_OK)
    report = struct(
        size(records[feed.table.key[0]]).alias("total_records"),
        quality.count_batch_duplicate_keys(feed.records_column, feed.table.key).alias(
            "duplicate_keys"
        ),
        quality.find_batch_violations(feed.records_column, feed.rules).alias(
            "violations"
        ),
    )
    return _FeedExpressions(
        body=when(
            should_parse,
            parse_json_strict("payload", feed.body_type, feed.any_value_in),
        ),
        records=when(body.isNotNull(), feed.flatten(body)),
        fault=when(body.isNotNull(), _first_failed_check(feed.faults(body, records))),
        report=when(records.isNotNull() & col("is_intact"), report),
    )


def _first_failed_check(checks: Iterable[ValidationCheck]) -> Column:
    error_schema = "struct<cause: string, field: string, detail: string>"

    def build_error(check: ValidationCheck) -> Column:
        error = struct(*map(lit, (check.cause, check.field, check.detail)))
        return when(check.applies, error.cast(error_schema))

    return coalesce(*map(build_error, checks), lit(None).cast(error_schema))


def parse_responses(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse the given feeds' responses, adding ``is_intact`` and each feed's ``records_column``.

    ``is_intact`` marks well-formed responses. It is false if the request failed, the payload is
    not JSON matching the feed's schema, or a validation check failed (recorded in ``fault``).
    Only the records column for the response's own feed can be populated.
    """
    is_parsed = greatest(
        lit(False), *(isnotnull(feed.records_column) for feed in feeds)
    )
    return (
        ensure_parallelism(
            responses.filter(col("feed").isin([feed.name for feed in feeds]))
        )
        .withColumns({_body_column(feed): _steps(feed).body for feed in feeds})
        .withColumns({feed.records_column: _steps(feed).records for feed in feeds})
        .withColumn("fault", coalesce(*(_steps(feed).fault for feed in feeds)))
        .withColumn("is_intact", is_parsed & col("fault").isNull())
        .drop(*map(_body_column, feeds))
    )


def check_responses(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Run ``parse_responses``, then add each response's quality report and resulting ``status``.

    The report columns are ``total_records``, ``duplicate_keys`` and ``violations``; they are zero
    or empty for a failed response. Any violation rejects a response. Duplicate keys never do.
    """
    report_df = parse_responses(responses, feeds).withColumn(
        "report", coalesce(*(_steps(feed).report for feed in feeds))
    )
    zero = lit(0).cast("bigint")
    return report_df.withColumns(
        {
            "total_records": coalesce("report.total_records", zero),
            "duplicate_keys": coalesce("report.duplicate_keys", zero),
            "violations": coalesce("report.violations", array()),
            "status": when(~col("is_intact"), FAILED)
            .when(size("report.violations") > 0, REJECTED)
            .otherwise(SUCCESS),
        }
    ).drop("report")


def is_accepted() -> Column:
    """Return whether a checked response is well-formed and passes all quality rules."""
    return col("status") == SUCCESS


def has_complete_keys(feed: Feed) -> Column:
    """Return whether a parsed response is well-formed and has no nulls in its merge key columns."""
    condition = col("is_intact")
    for column in feed.table.key:
        condition &= forall(col(feed.records_column)[column], isnotnull)
    return condition


def violation_messages() -> list[Column]:
    """Return a checked response's ``null_violations`` and ``range_violations`` message arrays."""
    return [
        quality.messages_of("violations", kind).alias(f"{kind}_violations")
        for kind in (quality.NotNull.kind, quality.InRange.kind)
    ]


def explode_records(parsed_df: DataFrame, feed: Feed, condition: Column) -> DataFrame:
    """Explode matching responses to one row per record: ``batch_id``, ``position``, raw columns.

    ``condition`` is applied inside the generator. As a filter, predicate pushdown would move it
    below the parsing step and duplicate the parse expression for every parsed column reference.
    """
    columns = (
        col(f"{feed.records_column}.{name}").alias(name)
        for name in feed.payload_columns
    )
    records = posexplode(when(condition, arrays_zip(*columns)))
    types = feed.table.columns
    casts = (
        f"TRY_CAST(record.{name} AS {types[name]}) AS {name}"
        for name in feed.payload_columns
    )
    return (
        parsed_df.filter(col("feed") == feed.name)
        .select("batch_id", "ingested_at", records.alias("position", "record"))
        .selectExpr("batch_id", "position", "ingested_at", *casts)
        .withColumn("_source", lit(feed.source))
    )


def normalize(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the records from a feed's well-formed responses without applying quality rules."""
    return explode_records(parse_responses(responses, [feed]), feed, col("is_intact"))


def get_accepted_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the records from a feed's responses that are well-formed and pass quality checks."""
    return explode_records(check_responses(responses, [feed]), feed, is_accepted())


def quality_report(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return quality check results for each well-formed response without loading any data."""
    report = struct(
        is_accepted().alias("passed"),
        "total_records",
        *violation_messages(),
        "duplicate_keys",
    )
    return check_responses(responses, feeds).select(
        "batch_id", "feed", inline(when(col("is_intact"), array(report)))
    )
