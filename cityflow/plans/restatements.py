"""Propagate historical data changes to the marts and record the restated metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cityflow.models.build import build_metric_marts
from cityflow.models.city_conditions import MART_CITY_CONDITIONS
from cityflow.models.safety_overview import MART_SAFETY_OVERVIEW
from cityflow.operators.relational import join_null_safe
from cityflow.sources import journal
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse

_METRIC_KEY_COLUMNS = {
    "mart": "string",
    "period": "date",
    "crime_category": "string",
    "measure": "string",
}

# Snapshots of the published metrics before each restatement, and the metrics it revised or added.
PUBLISHED_METRICS = TableSpec(
    "published_figures",
    {"restatement": "string", **_METRIC_KEY_COLUMNS, "value": "double"},
)
MART_RESTATEMENTS = TableSpec(
    "mart_restatements",
    {
        "restatement": "string",
        **_METRIC_KEY_COLUMNS,
        "change": "string",
        "old_value": "double",
        "new_value": "double",
    },
)


def restate_marts(
    warehouse: Warehouse, name: str, update_fn: Callable[[], object]
) -> DataFrame:
    """Run ``update_fn`` (e.g. a backfill), rebuild the marts and return the changed metrics.

    The published metrics are first snapshotted under the restatement's ``name``. If interrupted,
    rerun with the same name to compare against that snapshot, regardless of the marts' state.
    """
    published, restatements = map(
        warehouse.table, (PUBLISHED_METRICS, MART_RESTATEMENTS)
    )
    is_current = col("restatement") == name

    def replace_restatement_rows(table_spec: TableSpec, df: DataFrame) -> None:
        table = warehouse.table(table_spec)
        tagged = df.withColumn("restatement", lit(name))
        merged = (
            table.read()
            .filter(~is_current)
            .unionByName(tagged, allowMissingColumns=True)
        )
        journal.apply(journal.prepare_rewrite(table, merged))

    for table in (published, restatements):
        journal.recover_interrupted_changes(table)
    if published.read().filter(is_current).isEmpty():
        # An all-null sentinel row records that the snapshot was taken, even if the marts are empty.
        sentinel = warehouse.spark.range(1).drop("id")
        replace_restatement_rows(
            PUBLISHED_METRICS,
            _read_mart_metrics(warehouse).unionByName(
                sentinel, allowMissingColumns=True
            ),
        )

    update_fn()
    build_metric_marts(warehouse)
    old_metrics = (
        published.read().filter(is_current).withColumnRenamed("value", "old_value")
    )
    new_metrics = _read_mart_metrics(warehouse).withColumnRenamed("value", "new_value")
    is_new = col("restatement").isNull()
    joined = join_null_safe(new_metrics, old_metrics, list(_METRIC_KEY_COLUMNS), "left")
    changes = joined.filter(is_new | ~col("new_value").eqNullSafe(col("old_value")))
    change_type = when(is_new, "added").otherwise("revised")
    replace_restatement_rows(
        MART_RESTATEMENTS, changes.withColumn("change", change_type)
    )
    return restatements.read().filter(is_current).drop("restatement")


def _read_mart_metrics(warehouse: Warehouse) -> DataFrame:
    """Unpivot both marts to one row per measure. Their size is bounded by the date range."""

    def unpivot_mart(
        spec: TableSpec, period: str, category: str, *measures: str
    ) -> DataFrame:
        id_exprs = (
            f"'{spec.name}' AS mart",
            f"{period} AS period",
            f"{category} AS crime_category",
        )
        df = warehouse.read(spec).selectExpr(*id_exprs, *measures)
        return df.unpivot(df.columns[: len(id_exprs)], None, "measure", "value")

    weather = "avg_temperature_celsius", "max_windspeed_kmh"
    air = "size(parameters_measured) AS parameters_measured"
    crime = (
        "incident_count",
        "resolved_count",
        "bicycle_theft_count",
        "resolution_rate_pct",
    )
    conditions = unpivot_mart(
        MART_CITY_CONDITIONS, "date", "string(NULL)", *weather, air
    )
    return conditions.union(
        unpivot_mart(MART_SAFETY_OVERVIEW, "month_date", "crime_category", *crime)
    )
