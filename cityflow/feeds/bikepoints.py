"""Bike docking station feed: a daily snapshot with counts stored as key-value properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    exists,
    flatten,
    get,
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
from cityflow.functions.dates import utc_date
from cityflow.functions.geo import BoundingBox
from cityflow.functions.text import digits_only
from cityflow.operators.quality import InRange, not_null
from cityflow.sources.catalog import RAW_BIKEPOINTS

# Plausible bounds for station and incident coordinates, and for bikes and docks per station.
SERVICE_AREA = BoundingBox(south=51.0, north=52.0, west=-1.0, east=0.5)
BIKES_RANGE = InRange("nb_bikes", 0, 100)
DOCKS_RANGE = InRange("nb_docks", 1, 100)


def _count(value: Column) -> Column:
    """Return a count as a digit string, so quality rules also see values that would overflow."""
    is_string_or_integer = schema_of_variant(value).rlike(
        r"STRING|BIGINT|DECIMAL\((19|[23]\d),0"
    )
    return digits_only(when(is_string_or_integer, value.try_cast("string")))


def _flatten(stations: Column) -> Column:
    def extract_counts(key: str) -> Column:
        def get_first_value(properties: Column) -> Column:
            position = array_position(properties["key"], key).cast("int")
            return get(properties, position - 1)["value"]

        return transform(
            transform(stations["additionalProperties"], get_first_value), _count
        )

    return build_record_batch(
        snapshot_date=repeat_for_each(stations, utc_date("ingested_at")),
        station_id=stations["id"],
        station_name=stations["commonName"],
        lat=stations["lat"],
        lon=stations["lon"],
        nb_bikes=extract_counts("NbBikes"),
        nb_empty_docks=extract_counts("NbEmptyDocks"),
        nb_docks=extract_counts("NbDocks"),
    )


def _validation_checks(stations: Column, records: Column) -> list[ValidationCheck]:
    values = flatten(array_compact(stations["additionalProperties"]))["value"]
    value_types = array_distinct(transform(values, schema_of_variant))
    has_invalid_type = exists(
        value_types, lambda dtype: dtype.rlike("OBJECT|ARRAY|BOOLEAN")
    )
    return [
        ValidationCheck(
            has_invalid_type,
            "wrong_shape",
            "a property's value is neither text nor a number",
        )
    ]


BIKEPOINTS = Feed(
    name="bikepoints",
    table=RAW_BIKEPOINTS,
    source="tfl-bikepoint",
    body_type="""array<struct<
        id: string,
        commonName: string,
        lat: double,
        lon: double,
        additionalProperties: array<struct<key: string, value: variant>>>>""",
    flatten=_flatten,
    faults=_validation_checks,
    rules=(
        *not_null("station_id", "snapshot_date", "nb_docks"),
        InRange("lat", SERVICE_AREA.south, SERVICE_AREA.north),
        InRange("lon", SERVICE_AREA.west, SERVICE_AREA.east),
        BIKES_RANGE,
        DOCKS_RANGE,
    ),
)
