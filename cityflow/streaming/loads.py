"""Streaming jobs that maintain the raw tables, the city-conditions mart and station status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from cityflow.feeds import DAILY_FEEDS, Feed
from cityflow.models import city_conditions as conditions
from cityflow.models import staging
from cityflow.operators import merge
from cityflow.plans.ingest import load_responses
from cityflow.sources.scratch import materialize
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse
from cityflow.streaming.runner import start_stream, start_upserts

STATION_STATUS = TableSpec(
    "station_status",
    {
        "station_id": "string",
        "snapshot_date": "date",
        "station_name": "string",
        "nb_bikes": "bigint",
        "nb_docks": "bigint",
        "occupancy_rate": "double",
        "last_stocked_date": "date",
    },
    required=("station_id",),
    key=("station_id",),
)


def start_ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run the daily load on responses as they arrive.

    Keys are deduplicated against the raw tables rather than streaming state, because providers
    resend keys of any age. Retrying a micro-batch adds no duplicate rows or runs. Responses are
    loaded in arrival order within a batch, so the source must not split a backlog across batches.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_responses(warehouse, batch_df, feeds)

    return start_stream("ingest", responses, warehouse, load_batch, every)


def start_city_conditions(
    warehouse: Warehouse,
    weather: DataFrame,
    air: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the city-conditions mart from the raw weather and air quality streams.

    The state holds daily aggregates and never expires, so a backfill of any age updates its date.
    """
    aggregates_table = warehouse.table(conditions.DAILY_AGGREGATES)
    mart = warehouse.table(conditions.MART_CITY_CONDITIONS)

    def refresh_changed_dates(updates: DataFrame, _: int) -> None:
        updates = materialize(updates, warehouse.spark)
        merge.upsert(aggregates_table, updates)
        affected = aggregates_table.read().join(
            updates.select("date"), "date", "left_semi"
        )
        mart.replace_partitions(conditions.conditions_from_aggregates(affected))

    aggregates = conditions.daily_aggregates(
        staging.weather(weather), staging.air_quality(air)
    )
    return start_stream(
        mart.spec.name, aggregates, warehouse, refresh_changed_dates, every
    )


def station_status(snapshots: DataFrame) -> DataFrame:
    """Return each station's latest snapshot and the last date it had a bike (batch or streaming)."""
    sort_columns = ["snapshot_date", "nb_bikes", "nb_docks", "station_name"]
    latest = F.max(struct(*sort_columns, "occupancy_rate"))
    last_stocked = F.max(when(col("nb_bikes") > 0, col("snapshot_date")))
    stations = (
        staging.bikepoints(snapshots)
        .groupBy("station_id")
        .agg(latest.alias("latest"), last_stocked.alias("last_stocked_date"))
    )
    return stations.select("*", "latest.*").select(*STATION_STATUS.columns)


def start_station_status(
    warehouse: Warehouse, snapshots: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the ``station_status`` table. A late snapshot never overwrites a newer one."""
    return start_upserts(STATION_STATUS, station_status(snapshots), warehouse, every)
