"""Write each run to the run log exactly once, and each failed run's error to the loader log.

Before committing any rows, a load stages its runs along with the names of their journal changes.
After an interruption, the next load logs the runs whose change was committed. The remaining
responses wrote no data and are simply reloaded.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    regexp_replace,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    unix_micros,
    xxhash64,
)

from cityflow.feeds.responses import is_accepted
from cityflow.monitoring.errors import (
    ERROR_SEVERITY,
    LOADER_MANAGED_BY,
    LOADER_RESOURCE_TYPE,
)
from cityflow.operators.relational import force_shuffle_join, prefilter_by_keys
from cityflow.session import run_concurrently
from cityflow.sources import journal
from cityflow.sources.catalog import FUNCTION_LOGS, INGEST_RUNS, RAW_TABLES
from cityflow.sources.files import Location
from cityflow.sources.scratch import materialize, save
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RUNS = "runs"
_CHANGES = "changes.json"
_READY = "ready"
_LOGGED = "logged"


def run_id() -> Column:
    """Derive a deterministic run UUID from the metadata and payload of a response or repair."""
    fields = struct(
        *(
            "feed",
            "batch_id",
            "repair_id",
            "location_city",
            "location_id",
            "http_status",
        ),
        unix_micros("ingested_at").alias("at"),
        md5("payload").alias("body"),
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(to_json(fields)), uuid_pattern, "$1-$2-3$3-8$4-$5")


def loader_name(table_name: Column) -> Column:
    """The name under which a raw table's loader logs, such as ``extract-air-quality``."""
    return translate(regexp_replace(table_name, r"\Araw", "extract"), "_", "-")


def logged_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame | None:
    """Return the run log rows for the given ``run_id`` and ``started_at``, or None if not found."""
    log_table = warehouse.table(INGEST_RUNS)
    if not log_table.exists():
        return None
    try:
        journal.recover_interrupted_changes(log_table)
        partition_rows = log_table.read_partitions(
            INGEST_RUNS.partitioning.values_in(runs)
        )
        candidates = prefilter_by_keys(partition_rows, runs, ["run_id"])
        logged = materialize(
            candidates.join(force_shuffle_join(runs), "run_id", "left_semi")
        )
    except Exception:
        logger.warning(
            "The run log of %s could not be read", warehouse.root, exc_info=True
        )
        return None
    return None if logged.isEmpty() else logged


@dataclass(frozen=True)
class PendingRuns:
    """The staged ``runs`` of one load, including the ``cause`` of each failure."""

    warehouse: Warehouse
    folder: Location
    runs: DataFrame

    @classmethod
    def save(
        cls, warehouse: Warehouse, runs: DataFrame, changes: Iterable[journal.Change]
    ) -> PendingRuns:
        folder = _pending_folder(warehouse) / f"{time.time_ns()}-{uuid.uuid4().hex}"
        runs = save(runs, (folder / _RUNS).path)
        change_names = {
            change.table.spec.name: change.folder.name for change in changes
        }
        (folder / _CHANGES).write_text(json.dumps(change_names))
        (folder / _READY).write_text("")
        return cls(warehouse, folder, runs)

    def log(self, unpublished: list[str]) -> bool:
        """Log the runs, excluding ``unpublished`` tables. Return True if none remain pending."""
        if (
            is_done := all(self._append(unpublished, may_be_logged=False))
            and not unpublished
        ):
            (self.folder / _READY).remove()
        return is_done

    def recover(self) -> bool:
        """Recover interrupted changes and log their runs. Return True if the runs were logged.

        If a table is still unwritable, its runs stay pending without blocking other tables.
        """
        change_names = json.loads((self.folder / _CHANGES).read_text())
        unpublished, needs_retry = [], False
        for table in (
            self.warehouse.table(spec)
            for spec in RAW_TABLES
            if spec.name in change_names
        ):
            try:
                journal.recover_interrupted_changes(table)
            except Exception:
                logger.warning("%s could not be written", table.path, exc_info=True)
                needs_retry = True
            if not journal.is_finished(table, change_names[table.spec.name]):
                unpublished.append(table.spec.name)
        runs_logged, errors_logged = self._append(unpublished, may_be_logged=True)
        if runs_logged and errors_logged and not needs_retry:
            (self.folder / _LOGGED).write_text("")
        return runs_logged

    def _append(self, excluded_tables: list[str], may_be_logged: bool) -> list[bool]:
        """Append the runs and errors to their logs and return a success flag for each log.

        The data is already committed at this point, so a failure only logs a warning.
        """
        runs = self.runs.filter(~col("table_name").isin(excluded_tables))
        entries = {INGEST_RUNS: runs, FUNCTION_LOGS: _build_error_log_entries(runs)}

        def append_entries(spec: TableSpec) -> bool:
            table = self.warehouse.table(spec)
            df = entries[spec]
            key = list(spec.key)
            try:
                if may_be_logged:
                    journal.recover_interrupted_changes(table)
                    df = df.join(
                        prefilter_by_keys(table.read(), df, key), key, "left_anti"
                    )
                if not df.isEmpty():
                    table.append(df)
            except Exception:
                name = "run log" if spec is INGEST_RUNS else "loaders' log"
                logger.warning(
                    "The %s %s could not be written", name, table.path, exc_info=True
                )
                return False
            return True

        return run_concurrently(self.warehouse.spark, append_entries, entries)


def recover_interrupted_loads(warehouse: Warehouse) -> bool:
    """Recover and log interrupted loads, oldest first. Return False if a run log write fails."""
    for folder in sorted(
        _pending_folder(warehouse).children(), key=lambda folder: folder.name
    ):
        if (folder / _READY).exists() and not (folder / _LOGGED).exists():
            runs = warehouse.spark.read.parquet((folder / _RUNS).path)
            if not PendingRuns(warehouse, folder, runs).recover():
                return False
    return True


def _pending_folder(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, f"{warehouse.root}/loads.pending")


def _build_error_log_entries(runs: DataFrame) -> DataFrame:
    return runs.filter(~is_accepted()).select(
        shiftrightunsigned(xxhash64("run_id"), 1).alias("log_id"),
        col("started_at").alias("ts"),
        col("finished_at").alias("received_at"),
        loader_name(col("table_name")).alias("function_name"),
        lit(ERROR_SEVERITY).alias("severity"),
        lit(LOADER_RESOURCE_TYPE).alias("resource_type"),
        lit(LOADER_MANAGED_BY).alias("managed_by"),
        "run_id",
        col("cause").alias("message"),
    )
