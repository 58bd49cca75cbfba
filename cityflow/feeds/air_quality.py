"""Hourly air quality feed: one array per pollutant, unpivoted to one record per reading."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    transform,
)

from cityflow.feeds.feed import (
    ValidationCheck,
    Feed,
    truncate_to_times,
    build_record_batch,
    repeat_for_each,
    hourly_validation_checks,
)
from cityflow.functions.dates import parse_instant
from cityflow.operators.quality import InRange, not_null
from cityflow.sources.catalog import RAW_AIR_QUALITY

# Maps the provider's pollutant names to the stored names.
PARAMETERS = {"pm10": "pm10", "pm2_5": "pm25", "nitrogen_dioxide": "no2", "ozone": "o3"}
UNIT = "µg/m³"
CONCENTRATION_RANGE = InRange("value", 0, 10_000)


def _flatten(body: Column) -> Column:
    """Unpivot the pollutant arrays into a record batch, ordered by pollutant and then by hour."""
    hourly = body["hourly"]
    times = body["hourly"]["time"]
    null_values = repeat_for_each(times, lit(None))
    values = (
        coalesce(truncate_to_times(hourly[field], times), null_values)
        for field in PARAMETERS
    )
    parameters = concat(
        *(repeat_for_each(times, lit(name)) for name in PARAMETERS.values())
    )
    return build_record_batch(
        location_city=repeat_for_each(parameters, col("location_city")),
        location_id=repeat_for_each(parameters, col("location_id")),
        parameter=parameters,
        value=concat(*values),
        unit=repeat_for_each(parameters, lit(UNIT)),
        measured_at=flatten(
            array_repeat(transform(times, parse_instant), len(PARAMETERS))
        ),
    )


def _validation_checks(
    body: Column, records: Column, may_omit: bool = False
) -> Iterator[ValidationCheck]:
    yield from hourly_validation_checks(
        body["hourly"], list(PARAMETERS), records["measured_at"], may_omit
    )
    is_location_missing = col("location_id").isNull() | col("location_city").isNull()
    yield ValidationCheck(
        is_location_missing,
        "no_location",
        "the response doesn't name both its site and its city",
    )


AIR_QUALITY = Feed(
    name="air_quality",
    table=RAW_AIR_QUALITY,
    source="open-meteo-aq",
    body_type="""struct<hourly: struct<
        time: array<string>,
        pm10: array<double>,
        pm2_5: array<double>,
        nitrogen_dioxide: array<double>,
        ozone: array<double>>>""",
    any_value_in=("time",),
    flatten=_flatten,
    faults=_validation_checks,
    rules=(*not_null("parameter", "value", "measured_at"), CONCENTRATION_RANGE),
)

# The archive omits pollutants that a site did not measure; their readings are null.
AIR_QUALITY_ARCHIVE = replace(
    AIR_QUALITY, faults=partial(_validation_checks, may_omit=True)
)
