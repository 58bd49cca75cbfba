"""Detect provider updates to existing keys, which insert-only loads ignore."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from cityflow.feeds import INSERT_ONLY_FEEDS, Feed
from cityflow.feeds.responses import check_responses, is_accepted, explode_records
from cityflow.operators.merge import last_copy
from cityflow.operators.relational import (
    force_shuffle_join,
    union_all,
    filter_by_batch_bounds,
)
from cityflow.session import run_concurrently
from cityflow.sources.scratch import materialize
from cityflow.sources.warehouse import Warehouse


def ignored_revisions(
    raw: Warehouse, responses: DataFrame, feeds: Sequence[Feed] = INSERT_ONLY_FEEDS
) -> DataFrame:
    """Count the existing keys that were resent, and those that were revised, by table and column.

    Each key's latest accepted record is used. A value is revised if it matches no stored row for
    that key. Frequent revisions to a column suggest that its table should be upserted instead.
    """
    checked_responses = materialize(check_responses(responses, feeds).drop("payload"))

    def count_feed_revisions(feed: Feed) -> DataFrame:
        return _count_revised_keys(
            raw.read(feed.table),
            explode_records(checked_responses, feed, is_accepted()),
            feed,
        )

    return union_all(run_concurrently(raw.spark, count_feed_revisions, feeds))


def _count_revised_keys(
    stored: DataFrame, incoming: DataFrame, feed: Feed
) -> DataFrame:
    key_columns = list(feed.table.key)
    value_columns = [name for name in feed.payload_columns if name not in key_columns]
    existing = (
        filter_by_batch_bounds(stored, incoming, key_columns)
        .select(*key_columns, *value_columns)
        .distinct()
    )
    joined = (
        last_copy(incoming, key_columns)
        .alias("sent")
        .join(force_shuffle_join(existing).alias("known"), key_columns)
    )
    revision_flags = (
        expr(f"every(NOT sent.{name} <=> known.{name}) AS {name}")
        for name in value_columns
    )
    totals = (
        joined.groupBy(key_columns)
        .agg(*revision_flags)
        .agg(
            count("*").alias("resent_keys"),
            *(count_if(name).alias(name) for name in value_columns),
        )
    )
    return totals.unpivot(
        "resent_keys", value_columns, "column_name", "revised_keys"
    ).select(
        lit(feed.table.name).alias("table_name"),
        "column_name",
        "resent_keys",
        "revised_keys",
    )
