"""Error classification and messages for failed and rejected responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    left,
    lit,
    right,
    schema_of_variant,
    try_parse_json,
    when,
)

from cityflow.feeds.feed import Feed
from cityflow.feeds.responses import FAILED, HTTP_OK, REJECTED
from cityflow.functions.documents import is_json, parse_json_strict

_HTTP_SERVER_ERROR = 500
_MAX_EXCERPT_LENGTH = 60


def summary() -> Column:
    """Summarize a checked response's error without reading its payload; null on success."""
    status = col("status")
    http_status = col("http_status")
    failure_message = (
        when(http_status.isNull(), "the request got no answer")
        .when(
            http_status != HTTP_OK,
            format_string("the provider answered HTTP %d", http_status),
        )
        .otherwise(
            coalesce("fault.detail", lit("the payload is not JSON of the feed's shape"))
        )
    )
    rejection_message = array_join("violations.message", "; ")
    return when(status == FAILED, failure_message).when(
        status == REJECTED, rejection_message
    )


def with_failure_causes(checked_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each failed response's ``cause``, offending JSON ``field`` and ``detail`` message.

    The cause is the first match among ``no_answer``, ``http_error``, ``not_json``, ``wrong_shape``
    and the feed's validation checks. Classification requires extra parsing, so it runs only on
    failed responses. A rejected response gets only a detail, which lists its rule violations.
    """
    http_status = col("http_status")
    payload = col("payload")
    schema_matches = (
        when(
            col("feed") == feed.name,
            parse_json_strict("payload", feed.body_type).isNotNull(),
        )
        for feed in feeds
    )
    cause = (
        when(http_status.isNull(), "no_answer")
        .when(http_status != HTTP_OK, "http_error")
        .when(~is_json("payload"), "not_json")
        .when(~coalesce(*schema_matches), "wrong_shape")
        .otherwise(col("fault.cause"))
    )
    classified_df = checked_df.withColumn("cause", when(col("status") == FAILED, cause))

    excerpts = (extract(payload, lit(_MAX_EXCERPT_LENGTH)) for extract in (left, right))
    json_error = format_string(
        "the payload is not one JSON value; it runs from %s to %s", *excerpts
    )
    actual_schema = schema_of_variant(try_parse_json(payload))
    schema_error = concat_ws(
        " but ", lit("the payload is not of the feed's shape"), actual_schema
    )
    is_check_failure = col("cause") == col("fault.cause")
    detail = (
        when(is_check_failure, col("fault.detail"))
        .when(
            col("cause") == "not_json",
            when(payload != "", json_error).otherwise("no payload"),
        )
        .when(col("cause") == "wrong_shape", schema_error)
        .otherwise(summary())
    )
    field = when(is_check_failure, col("fault.field"))
    return classified_df.withColumns({"field": field, "detail": detail})


def is_retryable() -> Column:
    """Return whether a retry may succeed: the request got no response or a server error."""
    return coalesce(col("http_status") >= _HTTP_SERVER_ERROR, lit(True))
