"""A collection of tables under one root directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cityflow.session import run_concurrently
from cityflow.sources.files import Location
from cityflow.sources.scratch import scratch_path
from cityflow.sources.table import Table, TableSpec


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<name>.parquet``. A read-only table may be a single file."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse. A mistyped root raises instead of reading as empty tables."""
        if not Location(spark, root).exists():
            raise FileNotFoundError(f"There is no warehouse at {root}")
        return cls(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}.parquet", spec)

    def has(self, spec: TableSpec) -> bool:
        return self.table(spec).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def import_tables(self, source: Warehouse, specs: Sequence[TableSpec]) -> None:
        """Copy tables from ``source`` in their declared layout. Raise if any already exists."""
        for spec in specs:
            if self.has(spec):
                raise FileExistsError(f"{self.root} already has {spec.name}")

        def copy_table(spec: TableSpec) -> None:
            self.table(spec).replace(source.read(spec))

        run_concurrently(self.spark, copy_table, specs)

    def trial_copy(self, specs: Sequence[TableSpec]) -> Warehouse:
        """Return a scratch warehouse with copies of these tables that a job can safely modify."""
        scratch_warehouse = Warehouse.scratch(self.spark)
        scratch_warehouse.import_tables(self, specs)
        return scratch_warehouse


def read_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read a table from an existing warehouse."""
    return Warehouse.open(spark, root).read(spec)
