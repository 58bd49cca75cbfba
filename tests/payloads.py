"""Synthetic provider payload builders with valid, overridable defaults, and a schema check."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from cityflow import feeds

HOURS = ["2026-03-08T00:00", "2026-03-08T01:00"]


def weather(time: list = HOURS, **overrides: object) -> dict:
    defaults = {"temperature_2m": 5.0, "windspeed_10m": 10.0, "weathercode": 3}
    return _make_hourly_payload(time, defaults, overrides)


def air(time: list = HOURS, **overrides: object) -> dict:
    defaults = {"pm10": 1.0, "pm2_5": 2.0, "nitrogen_dioxide": 3.0, "ozone": 4.0}
    return _make_hourly_payload(time, defaults, overrides)


def _make_hourly_payload(time: list, defaults: dict, overrides: dict) -> dict:
    default_series = {name: [value] * len(time) for name, value in defaults.items()}
    return {"hourly": {"time": time} | default_series | overrides}


def article(**overrides: object) -> dict:
    return {"url": "https://example.com/a", "title": "Lanes open"} | overrides


def country(**overrides: object) -> dict:
    return {"cca2": "GB", "name": {"common": "Homeland"}} | overrides


def station(*properties: tuple[str, object], **overrides: object) -> dict:
    entries = [
        {"key": key, "value": value} for key, value in (*properties, ("NbDocks", "20"))
    ]
    return {
        "id": "Dock_1",
        "lat": 51.5,
        "lon": 0,
        "additionalProperties": entries,
    } | overrides


def holiday(**overrides: object) -> dict:
    return {"title": "Spring day", "date": "2026-05-04"} | overrides


def incident(
    crime_id: int | None, outcome: str | None = None, **overrides: object
) -> dict:
    status = None if outcome is None else {"category": outcome}
    defaults = {
        "id": crime_id,
        "category": "mugging",
        "month": "2026-01",
        "outcome_status": status,
    }
    return defaults | overrides


def matches_schema(value, data_type: DataType, feed: feeds.Feed) -> bool:
    """Return whether a JSON value conforms to the schema declared by its feed."""
    match data_type, value:
        case _, None:
            return True
        case StructType(), dict():
            fields_to_check = (
                field for field in data_type if field.name not in feed.any_value_in
            )
            return all(
                matches_schema(value.get(field.name), field.dataType, feed)
                for field in fields_to_check
            )
        case ArrayType(), list():
            return all(
                matches_schema(item, data_type.elementType, feed) for item in value
            )
        case MapType(), dict():
            return all(
                matches_schema(item, data_type.valueType, feed)
                for item in value.values()
            )
    allowed_types = {"string": [str], "bigint": [int], "double": [int, float]}
    allowed_types["variant"] = [str, int, float] if feed is feeds.BIKEPOINTS else [bool]
    return type(value) in allowed_types.get(data_type.simpleString(), [])
