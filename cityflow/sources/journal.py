"""Write-ahead journal for recovering interrupted table writes.

Spark commits a write file by file. An interrupted overwrite loses rows that exist nowhere else,
and an interrupted append may write only some of the rows for a key. Each change is therefore
staged next to the table, in ``<table>.pending``, and then marked ready. Once ready, it is
guaranteed to be applied: the next writer rolls it forward before doing anything else.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from cityflow.operators.relational import prefilter_by_keys
from cityflow.session import run_concurrently
from cityflow.sources.files import Location
from cityflow.sources.parquet import folder_value
from cityflow.sources.scratch import save

if TYPE_CHECKING:
    from cityflow.sources.table import Table

_ROWS, _LAYOUT = "rows", "layout.json"
_READY_TO_APPEND = "ready-to-append"
_READY_TO_REWRITE = "ready-to-rewrite"
_FINISHED = "finished"

# Each row group is read by one split, so small row groups keep splits and output files even in size.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}


@dataclass(frozen=True)
class Change:
    """Staged ``rows`` that are committed to a table if and only if the change is published."""

    table: Table
    folder: Location
    rows: DataFrame
    _ready_mark: str

    def publish(self) -> None:
        (self.folder / self._ready_mark).write_text("")
        if self._ready_mark == _READY_TO_APPEND:
            self.table.append(self.rows)
        else:
            _overwrite(self.table, self.folder)
        (self.folder / _FINISHED).write_text("")
        # Remove the marker so that a partially deleted folder is never treated as ready.
        (self.folder / self._ready_mark).remove()


def prepare_append(table: Table, rows: DataFrame) -> Change:
    """Stage rows whose keys are not yet in the table. Extra columns are kept in the staged data."""
    folder = _new_folder(table)
    extra_columns = [name for name in rows.columns if name not in table.spec.columns]
    rows = save(table.spec.conform(rows, *extra_columns), (folder / _ROWS).path)
    return Change(table, folder, rows, _READY_TO_APPEND)


def prepare_rewrite(
    table: Table,
    rows: DataFrame,
    shrinking: Iterable[object] = (),
    files: Mapping[object, int] | None = None,
) -> Change:
    """Stage an overwrite of the partitions present in ``rows``, or of an unpartitioned table.

    Args:
        rows: Replacement rows, which may be derived from the table itself.
        shrinking: Additional partitions to overwrite, even if they end up empty.
        files: Number of output files per partition. By default, Spark decides.
    """
    folder = _new_folder(table)
    options = _SMALL_ROW_GROUPS if files else {}
    rows = save(table.spec.conform(rows), (folder / _ROWS).path, **options)
    layout = {
        "shrinking": list(map(folder_value, shrinking)),
        "files": {folder_value(value): count for value, count in (files or {}).items()},
    }
    (folder / _LAYOUT).write_text(json.dumps(layout))
    return Change(table, folder, rows, _READY_TO_REWRITE)


def apply(change: Change) -> None:
    """Publish a change and delete its staging folder. Its rows can't be read afterwards."""
    change.publish()
    change.folder.remove()


def is_finished(table: Table, change_name: str) -> bool:
    """Return whether the change with this folder name has been committed to the table."""
    return (_pending_folder(table) / change_name / _FINISHED).exists()


def recover_interrupted_changes(table: Table) -> None:
    """Roll forward interrupted changes. Their staging folders are marked finished and retained."""
    _finish_pending_changes(table, [_READY_TO_REWRITE, _READY_TO_APPEND])


def recover_interrupted_rewrites(table: Table) -> None:
    """Roll forward interrupted rewrites, which would overwrite new rows if recovered later."""
    _finish_pending_changes(table, [_READY_TO_REWRITE])


def _finish_pending_changes(table: Table, markers: Sequence[str]) -> None:
    handlers = {_READY_TO_APPEND: _add_missing_rows, _READY_TO_REWRITE: _overwrite}
    for folder in _pending_folder(table).children():
        for marker in markers:
            if (folder / marker).exists() and not (folder / _FINISHED).exists():
                handlers[marker](table, folder)
                (folder / _FINISHED).write_text("")


def _pending_folder(table: Table) -> Location:
    return Location(table.spark, f"{table.path}.pending")


def _new_folder(table: Table) -> Location:
    # Spark ignores top-level Parquet files once a partition folder exists next to them.
    if (
        table.spec.partitioning
        and Location(table.spark, table.path).holds_parquet_directly()
    ):
        raise ValueError(
            f"{table.path} is not partitioned; import it into a warehouse first."
        )
    return _pending_folder(table) / uuid.uuid4().hex


def _read_staged_rows(table: Table, folder: Location) -> DataFrame:
    reader = table.spark.read.schema(table.spec.stored_schema)
    return reader.parquet((folder / _ROWS).path).select(*table.spec.columns)


def _add_missing_rows(table: Table, folder: Location) -> None:
    staged = _read_staged_rows(table, folder)
    table.append(
        staged.exceptAll(prefilter_by_keys(table.read(), staged, table.spec.key))
    )


def _overwrite(table: Table, folder: Location) -> None:
    staged = _read_staged_rows(table, folder)
    partitioning = table.spec.partitioning
    if partitioning is None:
        table.replace(staged)
        return
    layout = json.loads((folder / _LAYOUT).read_text())
    if layout["files"]:
        table.replace_files(staged, layout["files"])
    else:
        table.replace_partitions(staged)
    if layout["shrinking"]:
        empty_partitions = set(layout["shrinking"]) - set(
            map(folder_value, partitioning.values_in(staged))
        )
        empty_df = staged.filter("false")
        run_concurrently(
            table.spark,
            lambda value: table.replace_partition(value, empty_df),
            empty_partitions,
        )
