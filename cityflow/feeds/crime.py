"""Street crime feed: one month of nested incidents, with coordinates encoded as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import transform

from cityflow.feeds.feed import (
    ValidationCheck,
    Feed,
    build_record_batch,
    parse_failure_check,
)
from cityflow.functions.text import null_if_empty, parse_decimal
from cityflow.operators.quality import not_null
from cityflow.sources.catalog import RAW_CRIME


def _flatten(incidents: Column) -> Column:
    locations = incidents["location"]
    return build_record_batch(
        crime_id=incidents["id"],
        persistent_id=transform(incidents["persistent_id"], null_if_empty),
        category=incidents["category"],
        location_type=incidents["location_type"],
        lat=transform(locations["latitude"], parse_decimal),
        lon=transform(locations["longitude"], parse_decimal),
        street_name=locations["street"]["name"],
        outcome_status=incidents["outcome_status"]["category"],
        month=incidents["month"],
    )


def _validation_checks(body: Column, records: Column) -> list[ValidationCheck]:
    coordinates = {"latitude": records["lat"], "longitude": records["lon"]}
    return [
        parse_failure_check(name, body["location"][name], values)
        for name, values in coordinates.items()
    ]


CRIME = Feed(
    name="crime",
    table=RAW_CRIME,
    source="uk-police",
    body_type="""array<struct<
        id: bigint,
        persistent_id: string,
        category: string,
        location_type: string,
        location: struct<latitude: string, longitude: string, street: struct<name: string>>,
        outcome_status: struct<category: string>,
        month: string>>""",
    flatten=_flatten,
    faults=_validation_checks,
    rules=not_null("crime_id", "category", "month"),
)
