"""Landing folders: one response body per file, at ``<folder>/<feed>/<batch_id>.json``."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, octet_length, regexp_extract

from cityflow.functions.dates import timestamp_literal
from cityflow.functions.documents import is_json_document
from cityflow.session import register_pickle_by_value, ensure_parallelism
from cityflow.sources.files import Location

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

_FEED_AND_BATCH_PATTERN = r"/([^/]+)/(-?\d+)\.json\z"


def land_responses(responses: DataFrame, folder: str) -> int:
    """Write each non-empty payload byte for byte to its own file and return the file count.

    Spark's writers don't support custom file names, so tasks write the files directly. Task
    retries are idempotent: they write the same bytes to the same paths.
    """
    target = Location(responses.sparkSession, folder)
    target.make_folder()
    payloads = responses.filter(col("payload") != "").select(
        "feed", "batch_id", col("payload").cast("binary")
    )
    file_counts = ensure_parallelism(payloads).mapInArrow(
        partial(_write_files, target.uri), "files bigint"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
    for batch in batches:
        for feed in batch["feed"].unique():
            file_system.create_dir(f"{folder}/{feed}")
        for feed, batch_id, payload in zip(*batch.columns):
            with file_system.open_output_stream(
                f"{folder}/{feed}/{batch_id}.json"
            ) as file:
                file.write(payload.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def read_landed(
    spark: SparkSession, folder: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Read each landed file as one row in the feed response schema, plus its ``path``.

    The ingestion time defaults to the file's modification time. Files don't record the requested
    city or site, so set ``location_city`` and ``location_id`` before loading weather or air
    quality. Files not named ``<batch_id>.json`` are skipped with a warning.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    path = col("path")
    batch_id = regexp_extract(path, _FEED_AND_BATCH_PATTERN, 2).try_cast("bigint")
    num_skipped, example = (
        files.filter(batch_id.isNull()).agg(count("*"), F.min(path)).first()
    )
    if num_skipped:
        logger.warning(
            "Skipping %d file(s) not named <batch_id>.json, like %s",
            num_skipped,
            example,
        )
    ingestion_time = (
        timestamp_literal(ingested_at) if ingested_at else col("modificationTime")
    )
    return files.filter(batch_id.isNotNull()).select(
        batch_id.alias("batch_id"),
        regexp_extract(path, _FEED_AND_BATCH_PATTERN, 1).alias("feed"),
        ingestion_time.alias("ingested_at"),
        lit(None).cast("string").alias("location_city"),
        lit(None).cast("bigint").alias("location_id"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("payload"),
        path,
    )


def build_manifest(responses: DataFrame) -> DataFrame:
    """Return each payload's size, its MD5 checksum and whether it is a valid JSON document."""
    return responses.select(
        "batch_id",
        "feed",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        md5("payload").alias("payload_md5"),
        is_json_document("payload").alias("is_json"),
    )
