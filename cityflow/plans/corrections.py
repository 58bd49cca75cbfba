"""Alternatives to the default first-write-wins merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, lit, when

from cityflow.feeds import CRIME, WEATHER_ARCHIVE
from cityflow.feeds.responses import (
    get_accepted_records,
    has_complete_keys,
    parse_responses,
    explode_records,
)
from cityflow.operators import merge
from cityflow.operators.relational import force_shuffle_join, filter_by_batch_bounds
from cityflow.sources.catalog import RAW_CRIME, RAW_WEATHER
from cityflow.sources.journal import recover_interrupted_changes
from cityflow.sources.scratch import materialize
from cityflow.sources.warehouse import Warehouse


def insert_deduplicated_crime(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Insert new incidents, deduplicating even within a response, and return the inserted rows."""
    records = materialize(get_accepted_records(responses, CRIME))
    inserted = merge.insert_new_records(
        warehouse.table(RAW_CRIME), records, merge.first_copy
    )
    return inserted.select(*RAW_CRIME.columns)


def replace_forecasts(warehouse: Warehouse, archive: DataFrame) -> None:
    """Upsert the latest archived weather observation for each city and hour."""
    parsed = parse_responses(archive, [WEATHER_ARCHIVE])
    observations = explode_records(
        parsed, WEATHER_ARCHIVE, has_complete_keys(WEATHER_ARCHIVE)
    )
    latest = materialize(merge.last_copy(observations, RAW_WEATHER.key))
    merge.upsert(warehouse.table(RAW_WEATHER), latest)


def revise_crime_outcomes(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the provider's latest record for each incident and return the action for each."""
    table = warehouse.table(RAW_CRIME)
    recover_interrupted_changes(table)
    latest = materialize(
        merge.last_copy(get_accepted_records(responses, CRIME), RAW_CRIME.key)
    )
    revisions = materialize(_summarize_revisions(table.read(), latest))
    merge.upsert(table, latest)
    return revisions


def _summarize_revisions(existing: DataFrame, latest: DataFrame) -> DataFrame:
    existing_outcomes = (
        filter_by_batch_bounds(existing, latest, RAW_CRIME.key)
        .groupBy("crime_id", col("outcome_status").alias("stored_outcome"))
        .agg(count("*").alias("rows"))
    )
    joined = latest.join(force_shuffle_join(existing_outcomes), "crime_id", "left")
    action = (
        when(count("rows") == 0, "inserted")
        .when(
            every(col("stored_outcome").eqNullSafe(col("outcome_status"))),
            "outcome_same",
        )
        .otherwise("outcome_changed")
    )
    return joined.groupBy("crime_id", "batch_id", "month", "outcome_status").agg(
        coalesce(F.sum("rows"), lit(0)).alias("rows_replaced"), action.alias("action")
    )
