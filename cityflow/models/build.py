"""Build the models: register the staging views and overwrite the marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cityflow.defaults import HOME_COUNTRY
from cityflow.models.city_conditions import MART_CITY_CONDITIONS, city_conditions
from cityflow.models.news_enriched import MART_NEWS_ENRICHED, news_enriched
from cityflow.models.safety_overview import MART_SAFETY_OVERVIEW, safety_overview
from cityflow.models.staging import staging_views
from cityflow.operators.relational import union_all
from cityflow.session import run_concurrently
from cityflow.sources.journal import recover_interrupted_changes
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse

MARTS = (MART_CITY_CONDITIONS, MART_NEWS_ENRICHED, MART_SAFETY_OVERVIEW)


def register_staging_views(raw: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Register the staging views as temporary SQL views and return them by name."""
    views = staging_views(raw, as_of)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def write_mart(target: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Overwrite the entire mart, removing stale partitions, and return the written data."""
    table = target.table(spec)
    recover_interrupted_changes(table)
    table.replace(df)
    return table.read()


def build_models(
    raw: Warehouse, target: Warehouse, as_of: datetime, country_code: str = HOME_COUNTRY
) -> dict[str, DataFrame]:
    """Register the views of ``raw``, rebuild the marts in ``target`` and return all models by name.

    Marts depend only on the raw tables, so rerunning this recovers from an interrupted build.
    """
    views = register_staging_views(raw, as_of)
    news = news_enriched(views["stg_news"], views["stg_countries"], country_code)
    return views | _write_marts(
        target, _compute_metric_marts(views) | {MART_NEWS_ENRICHED: news}
    )


def build_metric_marts(warehouse: Warehouse) -> None:
    """Rebuild the conditions and safety marts, which do not depend on ``as_of`` or the country."""
    _write_marts(
        warehouse, _compute_metric_marts(staging_views(warehouse, datetime.now(UTC)))
    )


def _compute_metric_marts(views: Mapping[str, DataFrame]) -> dict[TableSpec, DataFrame]:
    return {
        MART_CITY_CONDITIONS: city_conditions(
            views["stg_weather"], views["stg_air_quality"]
        ),
        MART_SAFETY_OVERVIEW: safety_overview(
            views["stg_crime"], views["stg_bikepoints"], views["stg_bank_holidays"]
        ),
    }


def _write_marts(
    target: Warehouse, marts: Mapping[TableSpec, DataFrame]
) -> dict[str, DataFrame]:
    def write(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, write_mart(target, spec, marts[spec])

    return dict(run_concurrently(target.spark, write, marts))


def count_model_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its kind (table or view) and row count."""
    mart_names = {spec.name for spec in MARTS}
    return union_all(
        df.select(
            lit(name).alias("model"),
            lit("table" if name in mart_names else "view").alias("kind"),
            count("*").alias("row_count"),
        )
        for name, df in models.items()
    )
