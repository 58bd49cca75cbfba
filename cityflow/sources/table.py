"""Parquet tables with declared schemas: typed reads, and writes that avoid small or skewed files."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    spark_partition_id,
)

from cityflow.functions.dates import month_start, utc_date
from cityflow.operators.relational import isin_null_safe
from cityflow.session import session_defaults
from cityflow.sources.files import Location
from cityflow.sources.journal import recover_interrupted_rewrites
from cityflow.sources.parquet import folder_value, write_parquet

# Per-file overhead dominates small writes, so stop AQE from coalescing partitions into one task.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and how it is derived from a ``source`` column."""

    column: str
    data_type: str
    source: str
    derive: Callable[[Column], Column]

    def value(self) -> Column:
        return self.derive(col(self.source)).alias(self.column)

    def values_in(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.value()).distinct().collect()]


def by_day(timestamp_column: str, named: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning(named, "date", timestamp_column, utc_date)


def by_month(timestamp_column: str, named: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning(
        named, "date", timestamp_column, lambda value: month_start(utc_date(value))
    )


def by_column(column: str, data_type: str) -> Partitioning:
    """Partition by an existing column."""
    return Partitioning(column, data_type, column, lambda value: value)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        columns: ordered mapping of column name to SQL type.
        required: non-nullable columns; a null fails the write.
        key: the merge key columns.
        arrival_time: the timestamp column that defines arrival order.
        clustering: columns by which an overwrite sorts each partition, across its files.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    arrival_time: str | None = None
    partitioning: Partitioning | None = None
    clustering: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> str:
        """The schema as a DDL string, including the partition column."""
        types = dict(self.columns)
        if self.partitioning:
            types[self.partitioning.column] = self.partitioning.data_type
        return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the declared columns, cast to their types, followed by ``extra_columns``.

        A null in a required column raises an error.
        """

        def build_cast_expr(name: str) -> str:
            expr = f"CAST(`{name}` AS {self.columns[name]})"
            if name in self.required:
                expr = f"coalesce({expr}, raise_error('{self.name}.{name} must not be null'))"
            return f"{expr} AS `{name}`"

        return df.selectExpr(*map(build_cast_expr, self.columns), *extra_columns)


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by a spec and a path. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the declared columns. A table that does not exist yet reads as empty."""
        return self.scan().select(*self.spec.columns)

    def scan(self) -> DataFrame:
        """Like ``read``, but include the partition column to allow partition pruning."""
        return self._scan([self.path] if self.exists() else [])

    def read_partitions(self, values: Collection[object]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        root = Location(self.spark, self.path)
        partitioning = self.spec.partitioning
        if root.holds_parquet_directly():
            return self.read().filter(isin_null_safe(partitioning.value(), values))
        partition_dirs = (
            root / f"{partitioning.column}={folder_value(value)}" for value in values
        )
        paths = [directory.path for directory in partition_dirs if directory.exists()]
        return self._scan(paths, basePath=self.path).select(*self.spec.columns)

    def list_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of each data file."""
        paths = [self.path] if self.exists() else []
        with self._one_listing_task_per_core():
            files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.select("path", "length")

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a stream; each micro-batch takes all available files.

        Spark would split a backlog by file modification time rather than arrival time. When
        deduplication keeps the first record per key, the result would then depend on batch size.
        """
        Location(self.spark, self.path).make_folder()
        reader = self.spark.readStream.schema(self.spec.stored_schema)
        return reader.parquet(self.path).select(*self.spec.columns)

    def append(self, df: DataFrame) -> None:
        """Append rows, writing roughly as few files per partition as their size requires."""
        recover_interrupted_rewrites(self)
        self._write(self._laid_out(df), "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that are not in ``df``."""
        self._write(self._laid_out(df), "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(self._laid_out(df), "overwrite", partitionOverwriteMode="dynamic")

    def replace_files(self, df: DataFrame, file_counts: Mapping[str, int]) -> None:
        """Like ``replace_partitions``, with a file count per partition value and one task per file.

        A single partition skips the shuffle if it has enough input splits. Each file then holds
        whole splits, so file sizes are only roughly equal.
        """
        if len(file_counts) == 1:
            [(value, num_files)] = file_counts.items()
            if num_files == 1 or df.rdd.getNumPartitions() >= num_files:
                self.replace_partition(value, df.coalesce(num_files))
                return
        partition_value = col(self.spec.partitioning.column).cast("string")
        partition_value = coalesce(partition_value, lit(folder_value(None)))
        *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
        task_ranges_json = json.dumps(
            dict(zip(file_counts, zip(task_offsets, file_counts.values())))
        )
        task_range = from_json(lit(task_ranges_json), "map<string, array<int>>")[
            partition_value
        ]
        task_id = task_range[0] + pmod(F.hash(*self.spec.columns), task_range[1])
        repartitioned = self._storable(df).repartitionById(num_tasks, task_id)
        self._write(repartitioned, "overwrite", partitionOverwriteMode="dynamic")

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite a single partition, even if ``df`` is empty."""
        column = self.spec.partitioning.column
        partition_path = f"{self.path}/{column}={folder_value(value)}"
        write_parquet(self.spec.conform(df).drop(column), partition_path, "overwrite")

    @property
    def _folders(self) -> list[str]:
        return [self.spec.partitioning.column] if self.spec.partitioning else []

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.spec.stored_schema)
        if not paths:
            return reader.parquet()
        with self._one_listing_task_per_core():
            return reader.options(**options).parquet(*paths)

    def _one_listing_task_per_core(self) -> AbstractContextManager:
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
        }
        return session_defaults(self.spark, listing_conf)

    def _storable(self, df: DataFrame) -> DataFrame:
        df = self.spec.conform(df)
        partitioning = self.spec.partitioning
        return (
            df.withColumn(partitioning.column, partitioning.value())
            if partitioning
            else df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Colocate each table partition's rows, splitting large partitions across tasks."""
        df = self._storable(df)
        if self.spec.clustering:
            sort_columns = [*self._folders, *self.spec.clustering]
            # Break ties by input partition ID so rows with equal sort keys can still be split.
            range_partitioned = df.repartitionByRange(
                *sort_columns, spark_partition_id()
            )
            return range_partitioned.sortWithinPartitions(*sort_columns)
        return df.hint("rebalance", *self._folders) if self._folders else df

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        with session_defaults(df.sparkSession, _SMALL_WRITE_SETTINGS):
            write_parquet(df, self.path, mode, self._folders, **options)
