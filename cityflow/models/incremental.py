"""Update the safety mart incrementally by aggregating only the changed ingestion-date partitions.

Progress is tracked as a signature per raw table and ``ingested_at`` date. An update aggregates the
partitions whose signature changed, stores the aggregates under its update number, rewrites the
months whose aggregates changed, and only then commits its progress. Retries are idempotent: an
interrupted update reuses its number and overwrites its own aggregates, avoiding double counting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from cityflow.functions.dates import timestamp_literal, utc_date
from cityflow.models import safety_overview as safety
from cityflow.models import staging
from cityflow.operators.ranking import first_rows
from cityflow.operators.relational import broadcast_if_small, isin_null_safe, union_all
from cityflow.sources import journal
from cityflow.sources.catalog import RAW_BANK_HOLIDAYS, RAW_BIKEPOINTS, RAW_CRIME
from cityflow.sources.scratch import materialize
from cityflow.sources.table import TableSpec, by_column
from cityflow.sources.warehouse import Warehouse

_DAY_KEY = ["table_name", "ingest_date"]
_VERSION_COLUMNS = {
    "table_name": "string",
    "ingest_date": "date",
    "update_number": "bigint",
}

SAFETY_AGGREGATES = TableSpec(
    "safety_tallies",
    {
        **_VERSION_COLUMNS,
        "month_date": "date",
        "category": "string",
        "incidents": "bigint",
        "resolved": "bigint",
        "bicycle_thefts": "bigint",
        "station_id": "string",
        "snapshots": "bigint",
        "snapshots_with_bikes": "bigint",
        "bikes": "double",
        "docks": "double",
        "occupancy": "double",
    },
    partitioning=by_column("update_number", "bigint"),
)

SAFETY_PROGRESS = TableSpec(
    "safety_progress", {**_VERSION_COLUMNS, "signature": "string"}
)

_TRANSFORMS_BY_TABLE = {
    RAW_CRIME: (staging.crime, safety.crime_tallies),
    RAW_BIKEPOINTS: (staging.bikepoints, safety.station_tallies),
    RAW_BANK_HOLIDAYS: (staging.bank_holidays, safety.holiday_tallies),
}


def update_safety_overview(
    raw: Warehouse, target: Warehouse, ingested_before: datetime | None = None
) -> None:
    """Update the mart in ``target`` to reflect rows added to or deleted from the raw tables.

    Late-arriving rows are supported, even if their ``ingested_at`` precedes rows already processed.
    Only that column is read from unchanged partitions. Upserted partitions are re-aggregated.
    """
    aggregates_table = target.table(SAFETY_AGGREGATES)
    progress_table = target.table(SAFETY_PROGRESS)
    mart = target.table(safety.MART_SAFETY_OVERVIEW)
    journal.recover_interrupted_changes(mart)
    cutoff_filter = (
        col("ingested_at") < timestamp_literal(ingested_before)
        if ingested_before
        else lit(True)
    )
    update_number = 1 + (
        progress_table.read().agg(F.max("update_number")).first()[0] or 0
    )
    previous_signatures = progress_table.read().withColumnRenamed("signature", "old")
    previous_signatures = first_rows(
        previous_signatures, _DAY_KEY, [desc("update_number")]
    )
    signatures = _compute_partition_signatures(raw, cutoff_filter).join(
        previous_signatures, _DAY_KEY, "full"
    )
    version = when(expr("signature <=> old"), col("update_number")).otherwise(
        update_number
    )
    partitions = materialize(signatures.withColumn("current", version))
    changed_partitions = partitions.filter(col("current") == update_number)
    if not (changed_keys := changed_partitions.select(*_DAY_KEY).collect()):
        return

    def aggregate_changed_partitions(spec: TableSpec) -> DataFrame:
        ingest_dates = [day for name, day in changed_keys if name == spec.name]
        stage, aggregate = _TRANSFORMS_BY_TABLE[spec]
        staged = stage(
            raw.table(spec).read_partitions(ingest_dates).filter(cutoff_filter)
        )
        metadata_columns = {
            "table_name": lit(spec.name),
            "update_number": lit(update_number),
        }
        return aggregate(staged, spec.partitioning.value()).withColumns(
            metadata_columns
        )

    aggregates_table.replace_partition(
        update_number,
        union_all(map(aggregate_changed_partitions, _TRANSFORMS_BY_TABLE)),
    )
    stored_aggregates = aggregates_table.read()

    def get_aggregates(versions: DataFrame, version_column: str) -> DataFrame:
        versions = broadcast_if_small(
            versions.select(*_DAY_KEY, version_column).toDF(*_VERSION_COLUMNS)
        )
        return stored_aggregates.join(versions, list(_VERSION_COLUMNS), "left_semi")

    old_and_new = get_aggregates(changed_partitions, "update_number").union(
        get_aggregates(changed_partitions, "current")
    )
    changed_aggregates = (
        old_and_new.groupBy(*old_and_new.drop("update_number").columns)
        .count()
        .filter("count = 1")
    )
    if affected_months := mart.spec.partitioning.values_in(changed_aggregates):
        affected_aggregates = get_aggregates(partitions, "current").filter(
            isin_null_safe(col("month_date"), affected_months)
        )
        source_aggregates = (
            affected_aggregates.filter(col("table_name") == spec.name)
            for spec in _TRANSFORMS_BY_TABLE
        )
        existing_months = mart.spec.partitioning.values_in(
            mart.read_partitions(affected_months)
        )
        journal.apply(
            journal.prepare_rewrite(
                mart,
                safety.overview_from_aggregates(*source_aggregates),
                existing_months,
            )
        )

    # Write one row per changed partition, all in a single file so that the commit is atomic.
    progress_table.append(
        changed_partitions.withColumn("update_number", lit(update_number)).repartition(
            1
        )
    )


def _compute_partition_signatures(raw: Warehouse, cutoff_filter: Column) -> DataFrame:
    """Compute each partition's row count and a checksum of its ingestion times and file names."""
    columns = "ingested_at", "_metadata.file_name"
    ingest_metadata = union_all(
        raw.table(spec).scan().select(lit(spec.name).alias("table_name"), *columns)
        for spec in _TRANSFORMS_BY_TABLE
    )
    partitions = ingest_metadata.filter(cutoff_filter).groupBy(
        "table_name", utc_date("ingested_at").alias("ingest_date")
    )
    checksum = F.sum(pmod(xxhash64("ingested_at", "file_name"), 2**24))
    return partitions.agg(concat_ws(":", count("*"), checksum).alias("signature"))
