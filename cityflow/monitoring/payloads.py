"""Detect schema drift: fields that providers add or drop, which the fixed schemas would miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    map_keys,
    map_values,
    try_element_at,
    try_variant_get,
    when,
)

from cityflow import feeds
from cityflow.feeds.responses import HTTP_OK
from cityflow.functions.documents import parse_json_lenient
from cityflow.session import ensure_parallelism

_JSON_OBJECT_TYPE = "map<string, string>"


def _record_objects() -> Column:
    """Extract a response's record-level JSON objects, with null for non-object elements."""

    def matches_feed(*selected_feeds: feeds.Feed) -> Column:
        return col("feed").isin([feed.name for feed in selected_feeds])

    def parse_payload(data_type: str) -> Column:
        """Parse as a variant to null only mismatched parts, falling back on duplicate keys."""
        from_variant = try_variant_get(
            parse_json_lenient("payload", "variant"), "$", data_type
        )
        return coalesce(from_variant, parse_json_lenient("payload", data_type))

    hourly = parse_payload(f"struct<hourly: {_JSON_OBJECT_TYPE}>")["hourly"]
    articles = parse_payload(f"struct<articles: array<{_JSON_OBJECT_TYPE}>>")[
        "articles"
    ]
    divisions = parse_payload(
        f"map<string, struct<events: array<{_JSON_OBJECT_TYPE}>>>"
    )
    events = flatten(array_compact(map_values(divisions)["events"]))
    return (
        when(matches_feed(feeds.WEATHER, feeds.AIR_QUALITY), array(hourly))
        .when(matches_feed(feeds.NEWS), articles)
        .when(matches_feed(feeds.BANK_HOLIDAYS), events)
        .otherwise(parse_payload(f"array<{_JSON_OBJECT_TYPE}>"))
    )


def field_drift(responses: DataFrame) -> DataFrame:
    """Report present, null and missing counts and first/last seen times per feed and field."""
    objects = (
        ensure_parallelism(responses.filter(col("http_status") == HTTP_OK))
        .select("feed", "ingested_at", explode(_record_objects()).alias("object"))
        .filter(col("object").isNotNull())
    )
    # Add a null sentinel field to each object to compute the feed's total in the same pass.
    fields = array_append(array_distinct(map_keys("object")), lit(None).cast("string"))
    counts = (
        objects.withColumn("field", explode(fields))
        .groupBy("feed", "field")
        .agg(
            count("*").alias("objects"),
            count_if(try_element_at("object", "field").isNull()).alias("null_objects"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    missing_count = F.max("objects").over(Window.partitionBy("feed")) - col("objects")
    return counts.select(
        "feed",
        "field",
        "objects",
        "null_objects",
        missing_count.alias("missing_objects"),
        "first_seen",
        "last_seen",
    ).filter(col("field").isNotNull())
