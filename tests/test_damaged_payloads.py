"""Test that ingestion completes with the correct status when any part of a payload is mutated.

All payloads are synthetic and deliberately corrupted.
"""

from __future__ import annotations

import json

from pyspark.sql.types import DataType

from cityflow import feeds
from cityflow.plans.ingest import load_responses
from cityflow.sources.catalog import FEED_RESPONSES
from tests import payloads
from tests.payloads import matches_schema
from tests.support import make_response, collect_sorted_rows, create_df_from_spec

CRIME_LOCATION = {
    "latitude": "51.5",
    "longitude": "0.1",
    "street": {"name": "Mill Row"},
}
COUNTRY_ATTRIBUTES = {
    "capital": ["Ashby"],
    "area": 1.5,
    "languages": {"a": "A"},
    "currencies": {"P": {}},
}
VALID_PAYLOADS = {
    feeds.WEATHER: payloads.weather(),
    feeds.AIR_QUALITY: payloads.air(),
    feeds.NEWS: {
        "articles": [
            payloads.article(publishedAt="2026-03-08", source={"name": "Post"})
        ]
    },
    feeds.COUNTRIES: [payloads.country(population=5, **COUNTRY_ATTRIBUTES)],
    feeds.BIKEPOINTS: [payloads.station(("NbBikes", "3"))],
    feeds.BANK_HOLIDAYS: {
        "scotland": {"events": [payloads.holiday(notes="", bunting=True)]}
    },
    feeds.CRIME: [payloads.incident(1, "fined", location=CRIME_LOCATION)],
}
REPLACEMENT_VALUES = [
    None,
    True,
    -1,
    0.5,
    10**30,
    "",
    "\x00🚲",
    [],
    [None],
    [[1]],
    {},
    {"key": {"a": 1}},
]


def generate_mutations(value):
    """Yield variants of a JSON value with one node, at any depth, set to each replacement value."""
    yield from REPLACEMENT_VALUES
    if isinstance(value, dict):
        for key in value:
            yield from (
                value | {key: mutation} for mutation in generate_mutations(value[key])
            )
    elif isinstance(value, list):
        yield from ([mutation, *value[1:]] for mutation in generate_mutations(value[0]))


def test_load_rejects_malformed_payloads_without_aborting(spark, warehouse):
    rows = []
    invalid_batch_ids = set()
    valid_batch_ids = set()
    for feed, valid_payload in VALID_PAYLOADS.items():
        schema, valid_json = DataType.fromDDL(feed.body_type), json.dumps(valid_payload)
        mutated_cases = [
            (json.dumps(body), matches_schema(body, schema, feed))
            for body in generate_mutations(valid_payload)
        ]
        truncated_cases = [
            (valid_json[:length], False) for length in range(len(valid_json))
        ]
        valid_batch_ids.add(len(rows))
        for payload, has_valid_schema in [
            (valid_json, True),
            *mutated_cases,
            *truncated_cases,
        ]:
            if not has_valid_schema:
                invalid_batch_ids.add(len(rows))
            rows.append(make_response(len(rows), feed.name, payload))

    outcomes_df = load_responses(
        warehouse, create_df_from_spec(spark, FEED_RESPONSES, rows)
    )
    statuses = dict(collect_sorted_rows(outcomes_df, "batch_id", "status"))
    assert len(statuses) == len(rows)
    assert [
        rows[batch_id]
        for batch_id in invalid_batch_ids
        if statuses[batch_id] != "failed"
    ] == []
    assert {statuses[batch_id] for batch_id in valid_batch_ids} == {"success"}
