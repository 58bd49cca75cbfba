"""Country reference data feed. Each lookup returns a list; only the first entry is used."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    lit,
    map_keys,
    map_values,
    size,
)

from cityflow.feeds.feed import ValidationCheck, Feed, build_record_batch
from cityflow.operators.quality import not_null
from cityflow.sources.catalog import RAW_COUNTRIES


def _flatten(body: Column) -> Column:
    country = get(body, 0)
    record = {
        "country_code": country["cca2"],
        "country_name": country["name"]["common"],
        "capital": coalesce(get(country["capital"], 0), lit("")),
        "population": country["population"],
        "area_km2": country["area"],
        "region": country["region"],
        "languages": coalesce(array_compact(map_values(country["languages"])), array()),
        "currencies": coalesce(map_keys(country["currencies"]), array()),
    }
    return build_record_batch(
        **{column: array(value) for column, value in record.items()}
    )


COUNTRIES = Feed(
    name="countries",
    table=RAW_COUNTRIES,
    source="restcountries",
    body_type="""array<struct<
        cca2: string,
        name: struct<common: string>,
        capital: array<string>,
        population: bigint,
        area: double,
        region: string,
        languages: map<string, string>,
        currencies: map<string, struct<>>>>""",
    flatten=_flatten,
    faults=lambda body, _: [
        ValidationCheck(size(body) == 0, "no_country", "the list has no country")
    ],
    rules=not_null("country_code", "country_name"),
    replaces_stored=True,
)
