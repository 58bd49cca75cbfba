"""Shared Parquet writer for all tables and scratch data."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cityflow.session import session_defaults

# Spark's default timestamp encoding (INT96) has no min/max statistics, which prevents data skipping.
_SESSION_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Parquet pages have their own checksums, so skip Hadoop's .crc sidecar files on file:// paths.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def folder_value(value: object) -> str:
    """Format a date, number or null as it appears in a Hive-style partition folder name."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write the rows as Parquet, partitioned by the ``partition_by`` columns, without shuffling."""
    # A killed write leaves committed task files behind. Reusing its attempt ID would make the next
    # write commit them along with its own and duplicate those rows.
    attempt_conf = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
    }
    writer = rows.write.mode(mode).options(
        **_WITHOUT_CHECKSUM_FILES, **attempt_conf, **options
    )
    with session_defaults(rows.sparkSession, _SESSION_DEFAULTS):
        writer.partitionBy(list(partition_by)).parquet(path)
