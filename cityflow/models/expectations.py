"""The not-null and uniqueness tests declared for the staging views and marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from cityflow.operators import quality
from cityflow.operators.relational import union_all

# Columns that must not be null, by model.
NOT_NULL = {
    "stg_weather": ("forecast_at", "location_city"),
    "stg_air_quality": ("measured_at", "parameter"),
    "stg_news": ("article_id",),
    "stg_countries": ("country_code",),
    "stg_bikepoints": ("station_id", "snapshot_date"),
    "stg_bank_holidays": ("division", "title", "holiday_date"),
    "stg_crime": ("crime_id",),
    "mart_city_conditions": ("date",),
    "mart_news_enriched": ("article_id",),
    "mart_safety_overview": ("month_date",),
}

# The column that must be unique, by model.
UNIQUE = {
    "stg_news": "article_id",
    "stg_countries": "country_code",
    "stg_crime": "crime_id",
    "mart_city_conditions": "date",
}


def run_model_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per declared test, with ``failures`` counting nulls or duplicated values."""

    def build_result(model: str, column: str, test: str, failures: Column) -> Column:
        return struct(
            lit(model).alias("model"),
            lit(column).alias("column_name"),
            lit(test).alias("test"),
            failures.alias("failures"),
        )

    def check_not_null(model: str) -> DataFrame:
        results = [
            build_result(model, column, "not_null", count_if(isnull(column)))
            for column in NOT_NULL[model]
        ]
        return models[model].agg(array(*results).alias("results"))

    def check_unique(model: str) -> DataFrame:
        result = build_result(model, UNIQUE[model], "unique", count("*"))
        duplicates = quality.find_duplicate_values(models[model], UNIQUE[model])
        return duplicates.agg(array(result).alias("results"))

    results = union_all([*map(check_not_null, NOT_NULL), *map(check_unique, UNIQUE)])
    return results.select(inline("results")).withColumn("passed", col("failures") == 0)


def find_duplicate_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys that fail the models' uniqueness tests, with total and distinct row counts."""
    return union_all(
        quality.describe_duplicates(models[model], column).select(
            lit(model).alias("model"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
        for model, column in UNIQUE.items()
        if model in models
    )
