"""Optimize table layout for faster reads through file compaction and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    regexp_extract,
    transform,
    xxhash64,
)

from cityflow.functions.dates import hour_number
from cityflow.functions.numbers import count_distinct_small
from cityflow.operators.relational import prefilter_by_keys, union_all
from cityflow.session import run_concurrently
from cityflow.sources import journal
from cityflow.sources.catalog import RAW_AIR_QUALITY
from cityflow.sources.scratch import materialize
from cityflow.sources.table import Table, TableSpec
from cityflow.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20

# Partitions of at least this size are cheaper to rewrite individually than in a shared shuffle.
_REWRITE_ALONE_BYTES = 2**20
_DIGESTS_PER_TASK = 1_000_000

# Site and time come last: they let a large city span several files, and they compress well.
CLUSTERED_AIR_QUALITY = replace(
    RAW_AIR_QUALITY,
    name="clustered_air_quality",
    clustering=("location_city", "parameter", "location_id", "measured_at"),
)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list:
    """Compact partitions with more files than their size requires; return the partition values.

    Row data is unchanged. An interrupted compaction is completed by the next write to the table.
    """
    journal.recover_interrupted_changes(table)
    target_files = ceil(col("bytes") / target_bytes)
    fragmented = partition_file_stats(table).filter(col("files") > target_files)
    partitions = fragmented.select(
        table.spec.partitioning.column, target_files, "bytes"
    ).collect()
    large = [
        {value: count}
        for value, count, size in partitions
        if size >= _REWRITE_ALONE_BYTES
    ]
    small = {
        value: count for value, count, size in partitions if size < _REWRITE_ALONE_BYTES
    }

    def rewrite_partitions(files: dict[object, int]) -> None:
        journal.apply(
            journal.prepare_rewrite(table, table.read_partitions(files), files=files)
        )

    run_concurrently(
        table.spark, rewrite_partitions, [small, *large] if small else large
    )
    return sorted(value for value, _, _ in partitions)


def partition_file_stats(table: Table) -> DataFrame:
    """Return the current ``files`` and ``bytes`` totals per partition without opening any file."""
    partitioning = table.spec.partitioning
    partition_value = regexp_extract(
        "path", rf"/{partitioning.column}=([^/]+)/[^/]+\z", 1
    )
    partition_value = partition_value.try_cast(partitioning.data_type).alias(
        partitioning.column
    )
    by_partition = table.list_files().groupBy(partition_value)
    return by_partition.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_and_verify(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact raw tables and return a before/after comparison of each day's files and rows.

    Rows are matched by a 64-bit digest of all columns, so verification does not copy or shuffle
    the tables. A changed row keeps its digest with probability 2**-64. Distinct row counts are
    exact: rows that share a digest are compared column by column.
    """

    def compact_and_report(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        day_col = spec.partitioning.column
        journal.recover_interrupted_changes(table)
        old_stats, old_digests = map(
            materialize, (partition_file_stats(table), _stored_digests(table))
        )
        compact(table, target_bytes)
        report = _compare_partitions(old_digests, table)
        for name, stats in (
            ("files_before", old_stats),
            ("files_after", partition_file_stats(table)),
        ):
            report = report.join(
                stats.select(day_col, col("files").alias(name)), day_col, "left"
            )
        return report.selectExpr(
            *(
                f"'{spec.name}' AS table_name",
                day_col,
                "appends",
                "files_before",
                "files_after",
            ),
            "files_after < files_before AS rewritten",
            *("rows_before", "rows_after", "distinct_rows", "rows_changed"),
        )

    return union_all(run_concurrently(warehouse.spark, compact_and_report, specs))


def _row_digest(spec: TableSpec) -> Column:
    # Spark's hashes ignore nulls and array boundaries, so include null flags and array sizes.
    hash_inputs = []
    for name, data_type in spec.columns.items():
        hash_inputs.append(isnull(name))
        if data_type.startswith("array"):
            hash_inputs += [
                array_size(name),
                transform(name, lambda element: element.isNull()),
            ]
        hash_inputs.append(col(name))
    return xxhash64(*hash_inputs).alias("digest")


def _stored_digests(table: Table) -> DataFrame:
    """Return each row's partition date, ingestion ``hour`` of day and ``digest``."""
    hour = pmod(hour_number("ingested_at"), 24).alias("hour")
    return table.read().select(
        table.spec.partitioning.value(), hour, _row_digest(table.spec)
    )


def _compare_partitions(old_digests: DataFrame, table: Table) -> DataFrame:
    """Return each day's append count and its before, after, distinct and changed row counts."""
    day_col = table.spec.partitioning.column
    digests = union_all([old_digests.withColumn("old", lit(1)), _stored_digests(table)])
    aggs = F.count("old").alias("rows_before"), count_if(isnull("old")).alias(
        "rows_after"
    )
    totals = digests.groupBy(day_col).agg(
        count_distinct_small(col("hour")).alias("appends"), *aggs
    )

    # Digests within a split are nearly all unique, so map-side aggregation would only cause spills.
    num_partitions = old_digests.count() // _DIGESTS_PER_TASK + 1
    digest_counts = (
        digests.repartition(num_partitions, "digest")
        .groupBy(day_col, "digest")
        .agg(*aggs)
    )
    anomalies = materialize(digest_counts.filter("rows_before != 1 OR rows_after != 1"))
    count_diff = F.abs(col("rows_after") - col("rows_before"))
    changes = anomalies.select(day_col, count_diff.alias("changed"))
    duplicate_counts = _count_duplicates(table, anomalies.filter("rows_after > 1"))
    return (
        union_all([totals, changes, duplicate_counts])
        .fillna(0)
        .groupBy(day_col)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("appends", "rows_before", "rows_after")
            ),
            F.sum(col("rows_after") - col("repeats")).alias("distinct_rows"),
            F.sum("changed").alias("rows_changed"),
        )
    )


def _count_duplicates(table: Table, shared_digests: DataFrame) -> DataFrame:
    """Return the day and number of extra copies (``repeats``) for each possibly duplicated row."""
    spec = table.spec
    rows = prefilter_by_keys(
        table.read().select("*", _row_digest(spec)), shared_digests, ["digest"]
    )
    duplicate_counts = rows.groupBy(*spec.columns).agg(
        (F.count("*") - 1).alias("repeats")
    )
    return duplicate_counts.select(spec.partitioning.value(), "repeats")


def cluster_air_quality(source: Warehouse, target: Warehouse) -> Table:
    """Write all readings partitioned by ingestion day and clustered by city and pollutant."""
    table = target.table(CLUSTERED_AIR_QUALITY)
    table.replace(source.read(RAW_AIR_QUALITY))
    return table


def describe_clusters(table: Table) -> DataFrame:
    """Summarize each daily partition by city and pollutant, for verifying a rewrite."""
    return (
        table.scan()
        .groupBy("ingest_date", "location_city", "parameter")
        .agg(
            F.count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_values"),
            F.min("measured_at").alias("first_measured_at"),
            F.max("measured_at").alias("last_measured_at"),
        )
    )
