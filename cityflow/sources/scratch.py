"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cityflow.sources.files import Location
from cityflow.sources.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders to delete when the active scope exits; the first is the scope's root.
_scope_folders: ContextVar[list[Location] | None] = ContextVar(
    "scope_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return f"file://{_local_folder().name}"


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cityflow-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, falling back to the shared folder."""
    scope = _scope_folders.get()
    return f"{scope[0].path if scope else shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch data created inside the block to a new folder that is deleted on exit.

    DataFrames materialized inside the block can't be used after it exits. Like Spark checkpoints,
    scratch data created outside any scope is not cleaned up.
    """
    folders = [Location(spark, scratch_path(spark, "scope"))]
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def register_scope_cleanup(folder: Location) -> None:
    """Register a folder that the caller just created for cleanup by the active scope, if any."""
    if scope := _scope_folders.get():
        scope.append(folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute the rows once, write them to scratch Parquet and read them back.

    This truncates lineage like a checkpoint, but the output is compressed, supports column
    pruning and can be counted from its metadata.
    """
    return save(rows, scratch_path(rows.sparkSession, "rows"), spark)


def save(
    rows: DataFrame, path: str, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write rows to a new folder and read them back with ``spark`` (default: their own session)."""
    write_parquet(rows, path, **options)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)
