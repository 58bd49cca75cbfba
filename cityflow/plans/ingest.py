"""Daily ingestion: validate responses, merge the accepted ones, and log one run per response."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    greatest,
    lit,
    when,
    zeroifnull,
)

from cityflow.feeds import DAILY_FEEDS, Feed
from cityflow.feeds.causes import summary
from cityflow.feeds.responses import (
    REJECTED,
    check_responses,
    is_accepted,
    explode_records,
    violation_messages,
)
from cityflow.operators import merge
from cityflow.operators.relational import broadcast_if_small, union_all
from cityflow.plans import run_log
from cityflow.session import run_concurrently
from cityflow.sources.journal import Change
from cityflow.sources.scratch import materialize, register_scope_cleanup
from cityflow.sources.warehouse import Warehouse

OUTCOME_COLUMNS = (
    "batch_id",
    "table_name",
    "status",
    "rows_extracted",
    "rows_inserted",
    "duplicate_keys",
    "quality_passed",
    "null_violations",
    "range_violations",
)


def load_responses(
    warehouse: Warehouse, responses: DataFrame, feeds: Sequence[Feed] = DAILY_FEEDS
) -> DataFrame:
    """Load the given feeds' responses into their raw tables and return one outcome per response.

    The result is equivalent to loading the responses sequentially in arrival order. Each is logged
    as one run starting at its fetch time, and a failed or rejected one also logs an error.
    Responses already in the run log are skipped and keep their outcome, so the load is idempotent:
    a rerun after an interruption or a success never loses or duplicates rows, runs or errors.

    If a feed's table can't be written, the other feeds still load, and the error is raised at the
    end. That feed's runs are logged once a later load has written their rows.
    """
    can_log = run_log.recover_interrupted_loads(warehouse)
    validated, previous_runs = _validate_new_responses(warehouse, responses, feeds)
    errors: dict[str, Exception] = {}

    def run_per_feed(
        step: Callable[[Feed], Change | None], target_feeds: Iterable[Feed]
    ) -> list:
        def try_step(feed: Feed) -> Change | None:
            try:
                return step(feed)
            except Exception as error:
                errors[feed.table.name] = error
                return None

        return run_concurrently(warehouse.spark, try_step, target_feeds)

    loadable = validated.filter(is_accepted() & (col("total_records") > 0))
    active_names = loadable.agg(collect_set("feed")).first()[0]
    active_feeds = [feed for feed in feeds if feed.name in active_names]
    prepared = run_per_feed(
        lambda feed: _prepare_merge(warehouse, validated, feed), active_feeds
    )
    changes = {feed: change for feed, change in zip(active_feeds, prepared) if change}

    runs = _build_run_records(validated, changes, feeds).filter(
        ~col("table_name").isin(*errors)
    )
    pending = run_log.PendingRuns.save(warehouse, runs, changes.values())
    run_per_feed(lambda feed: changes[feed].publish(), changes)
    if can_log and pending.log(unpublished=list(errors)):
        for completed in (pending, *changes.values()):
            register_scope_cleanup(completed.folder)
    if errors:
        raise ExceptionGroup(
            f"Could not load {', '.join(errors)}", list(errors.values())
        )
    return union_all(filter(None, [pending.runs, previous_runs])).select(
        *OUTCOME_COLUMNS
    )


def _validate_new_responses(
    warehouse: Warehouse, responses: DataFrame, feeds: Sequence[Feed]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the validated responses not yet in the run log, and the logged runs for the rest."""
    if "repair_id" not in responses.columns:
        responses = responses.withColumn("repair_id", lit(None).cast("bigint"))
    validated = check_responses(responses, feeds).withColumn("run_id", run_log.run_id())
    validated = materialize(validated.drop("payload"), warehouse.spark)
    runs = validated.select("run_id", col("ingested_at").alias("started_at"))
    if previous_runs := run_log.logged_runs(warehouse, runs):
        logged_ids = broadcast_if_small(previous_runs.select("run_id"))
        validated = materialize(validated.join(logged_ids, "run_id", "left_anti"))
    return validated, previous_runs


def _prepare_merge(warehouse: Warehouse, validated: DataFrame, feed: Feed) -> Change:
    table = warehouse.table(feed.table)
    records = explode_records(validated, feed, is_accepted())
    if feed.replaces_stored:
        return merge.prepare_upsert(
            table, materialize(merge.last_copy(records, feed.table.key))
        )
    return merge.prepare_insert(table, records)


def _build_run_records(
    validated: DataFrame, changes: dict[Feed, Change], feeds: Sequence[Feed]
) -> DataFrame:
    """Build one run per response. Upserted records count as inserted even if later superseded."""
    join_keys = ["feed", "batch_id"]
    insert_feeds = (feed for feed in changes if not feed.replaces_stored)
    new_rows = (
        changes[feed].rows.withColumn("feed", lit(feed.name)) for feed in insert_feeds
    )
    new_rows = union_all(df.select(join_keys) for df in (validated.limit(0), *new_rows))
    name = col("feed")
    is_upsert = is_accepted() & name.isin(
        [feed.name for feed in feeds if feed.replaces_stored]
    )
    rows_inserted = when(is_upsert, col("total_records")).otherwise(zeroifnull("count"))
    table_name = coalesce(*(when(name == feed.name, feed.table.name) for feed in feeds))
    return validated.join(
        new_rows.groupBy(join_keys).count(), join_keys, "left"
    ).select(
        *("run_id", "batch_id", "repair_id", "status", "duplicate_keys"),
        table_name.alias("table_name"),
        col("total_records").alias("rows_extracted"),
        rows_inserted.alias("rows_inserted"),
        (col("status") != REJECTED).alias("quality_passed"),
        *violation_messages(),
        col("ingested_at").alias("started_at"),
        greatest("ingested_at", current_timestamp()).alias("finished_at"),
        summary().alias("cause"),
    )
