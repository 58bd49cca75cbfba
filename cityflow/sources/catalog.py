"""Table definitions for responses, raw records and logs."""

from __future__ import annotations

from collections.abc import Mapping

from cityflow.sources.table import TableSpec, by_day

FEED_RESPONSES = TableSpec(
    "feed_responses",
    {
        "batch_id": "bigint",
        "feed": "string",
        "ingested_at": "timestamp",
        "location_city": "string",
        "location_id": "bigint",
        "http_status": "int",
        "payload": "string",
    },
    required=("batch_id", "feed", "ingested_at"),
    key=("batch_id",),
    arrival_time="ingested_at",
)

ARCHIVE_RESPONSES = TableSpec(
    "archive_responses",
    {**FEED_RESPONSES.columns, "request_month": "string"},
    required=FEED_RESPONSES.required,
    key=FEED_RESPONSES.key,
)

REPAIRED_RESPONSES = TableSpec(
    "repaired_responses",
    {
        "repair_id": "bigint",
        "batch_id": "bigint",
        "repaired_at": "timestamp",
        "location_city": "string",
        "location_id": "bigint",
        "http_status": "int",
        "payload": "string",
    },
    required=("repair_id", "batch_id", "repaired_at"),
    key=("repair_id",),
)


def _raw_table(
    name: str,
    columns: Mapping[str, str],
    key: tuple[str, ...],
    also_required: tuple[str, ...] = (),
) -> TableSpec:
    """Define a raw table with ingestion time and source columns, partitioned by ingestion date."""
    return TableSpec(
        name,
        {"ingested_at": "timestamp", **columns, "_source": "string"},
        required=("ingested_at", *key, *also_required, "_source"),
        key=key,
        arrival_time="ingested_at",
        partitioning=by_day("ingested_at", named="ingest_date"),
    )


RAW_WEATHER = _raw_table(
    "raw_weather",
    {
        "location_city": "string",
        "temperature_2m": "double",
        "windspeed_10m": "double",
        "weathercode": "bigint",
        "forecast_date": "timestamp",
    },
    key=("forecast_date", "location_city"),
)

RAW_AIR_QUALITY = _raw_table(
    "raw_air_quality",
    {
        "location_city": "string",
        "location_id": "bigint",
        "parameter": "string",
        "value": "double",
        "unit": "string",
        "measured_at": "timestamp",
    },
    key=("location_id", "parameter", "measured_at"),
    also_required=("location_city",),
)

RAW_NEWS = _raw_table(
    "raw_news",
    {
        "article_id": "string",
        "title": "string",
        "description": "string",
        "url": "string",
        "published_at": "timestamp",
        "source_name": "string",
    },
    key=("article_id",),
)

RAW_COUNTRIES = _raw_table(
    "raw_countries",
    {
        "country_code": "string",
        "country_name": "string",
        "capital": "string",
        "population": "bigint",
        "area_km2": "double",
        "region": "string",
        "languages": "array<string>",
        "currencies": "array<string>",
    },
    key=("country_code",),
    also_required=("languages", "currencies"),
)

RAW_BIKEPOINTS = _raw_table(
    "raw_bikepoints",
    {
        "snapshot_date": "date",
        "station_id": "string",
        "station_name": "string",
        "lat": "double",
        "lon": "double",
        "nb_bikes": "bigint",
        "nb_empty_docks": "bigint",
        "nb_docks": "bigint",
    },
    key=("station_id", "snapshot_date"),
)

RAW_BANK_HOLIDAYS = _raw_table(
    "raw_bank_holidays",
    {
        "division": "string",
        "title": "string",
        "holiday_date": "string",
        "notes": "string",
        "bunting": "boolean",
    },
    key=("division", "holiday_date", "title"),
)

RAW_CRIME = _raw_table(
    "raw_crime",
    {
        "crime_id": "bigint",
        "persistent_id": "string",
        "category": "string",
        "location_type": "string",
        "lat": "double",
        "lon": "double",
        "street_name": "string",
        "outcome_status": "string",
        "month": "string",
    },
    key=("crime_id",),
)

RAW_TABLES = (
    RAW_WEATHER,
    RAW_AIR_QUALITY,
    RAW_NEWS,
    RAW_COUNTRIES,
    RAW_BIKEPOINTS,
    RAW_BANK_HOLIDAYS,
    RAW_CRIME,
)

INGEST_RUNS = TableSpec(
    "ingest_runs",
    {
        "run_id": "string",
        "batch_id": "bigint",
        "repair_id": "bigint",
        "table_name": "string",
        "rows_extracted": "bigint",
        "rows_inserted": "bigint",
        "duplicate_keys": "bigint",
        "quality_passed": "boolean",
        "null_violations": "array<string>",
        "range_violations": "array<string>",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
    },
    required=(
        "run_id",
        "table_name",
        "null_violations",
        "range_violations",
        "started_at",
    ),
    key=("run_id",),
    arrival_time="started_at",
    partitioning=by_day("started_at", named="run_date"),
)

FUNCTION_LOGS = TableSpec(
    "function_logs",
    {
        "log_id": "bigint",
        "ts": "timestamp",
        "received_at": "timestamp",
        "function_name": "string",
        "severity": "string",
        "resource_type": "string",
        "managed_by": "string",
        "run_id": "string",
        "message": "string",
    },
    required=("log_id", "ts", "received_at"),
    key=("log_id",),
    arrival_time="received_at",
)

RESPONSE_TABLES = (FEED_RESPONSES, ARCHIVE_RESPONSES, REPAIRED_RESPONSES)
INPUT_TABLES = (*RESPONSE_TABLES, *RAW_TABLES, INGEST_RUNS, FUNCTION_LOGS)
