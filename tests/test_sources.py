"""Tests for table I/O, scratch storage and landing directories."""

from __future__ import annotations

import hashlib
import shutil
from datetime import date
from itertools import groupby
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from cityflow.plans.layout import cluster_air_quality
from cityflow.session import run_concurrently, session_defaults
from cityflow.sources import landing, scratch
from cityflow.sources.catalog import FEED_RESPONSES, RAW_AIR_QUALITY, RAW_CRIME
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse
from tests.support import (
    at,
    create_df,
    list_partition_files,
    get_physical_plan,
    make_response,
    collect_sorted_rows,
    create_df_from_spec,
)


def create_crime_df(spark, *days):
    rows = [
        {"crime_id": day, "ingested_at": at(f"2026-01-{day:02}T00:30")} for day in days
    ]
    return create_df_from_spec(spark, RAW_CRIME, rows)


def test_conform_casts_orders_and_drops_columns(spark):
    spec = TableSpec("readings", {"site": "bigint", "day": "date"})
    input_df = create_df(
        spark, "extra int, day string, site int", [(0, "2026-01-02", 3)]
    )
    assert spec.conform(input_df).dtypes == [("site", "bigint"), ("day", "date")]
    assert collect_sorted_rows(spec.conform(input_df)) == [(3, date(2026, 1, 2))]


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    table = warehouse.table(RAW_CRIME)
    with pytest.raises(
        SparkRuntimeException, match="raw_crime.crime_id must not be null"
    ):
        table.append(
            create_df_from_spec(spark, RAW_CRIME, [{"crime_id": 1}, {"crime_id": None}])
        )
    assert table.read().isEmpty()


def test_unwritten_table_is_empty_but_missing_warehouse_raises(spark, warehouse):
    assert warehouse.read(RAW_CRIME).dtypes == list(RAW_CRIME.columns.items())
    assert warehouse.read(RAW_CRIME).isEmpty()
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, f"{warehouse.root}/mistyped")


def test_append_partition_overwrite_and_full_overwrite(spark, warehouse):
    table = warehouse.table(RAW_CRIME)
    table.append(create_crime_df(spark, 1, 2))
    table.append(create_crime_df(spark, 2))
    assert collect_sorted_rows(table.read(), "crime_id") == [(1,), (2,), (2,)]
    table.replace_partitions(create_crime_df(spark, 2, 3))
    assert collect_sorted_rows(table.read(), "crime_id") == [(1,), (2,), (3,)]
    table.replace(create_crime_df(spark, 4))
    assert list(list_partition_files(table)) == ["ingest_date=2026-01-04"]


def test_append_does_not_commit_files_from_interrupted_write(spark, warehouse):
    table = warehouse.table(RAW_CRIME)
    table.append(create_crime_df(spark, 1))
    table_dir = Path(table.path)
    orphan_dir = (
        table_dir
        / "_temporary/0/task_202601010000_0001_m_000000/ingest_date=2026-01-09"
    )
    shutil.copytree(table_dir / "ingest_date=2026-01-01", orphan_dir)
    table.append(create_crime_df(spark, 2))
    assert collect_sorted_rows(table.read(), "crime_id") == [(1,), (2,)]


def test_read_partitions_prunes_other_partitions(spark, warehouse):
    table = warehouse.table(RAW_CRIME)
    table.append(create_crime_df(spark, 1, 2, 3))
    for file in Path(table.path, "ingest_date=2026-01-01").glob("*.parquet"):
        file.write_bytes(b"damaged on purpose: reading this file would raise")
    assert collect_sorted_rows(
        table.read_partitions([date(2026, 1, 3), None]), "crime_id"
    ) == [(3,)]


def test_multi_task_append_writes_one_file_per_small_partition(spark, warehouse):
    table = warehouse.table(RAW_CRIME)
    table.append(create_crime_df(spark, *[1, 2] * 8).repartition(8))
    assert list(map(len, list_partition_files(table).values())) == [1, 1]


def test_import_does_not_overwrite_existing_table(spark, warehouse):
    warehouse.table(RAW_CRIME).append(create_crime_df(spark, 1))
    with pytest.raises(FileExistsError):
        warehouse.import_tables(Warehouse.scratch(spark), [RAW_CRIME])


def test_clustering_colocates_rows_by_city_and_pollutant(spark, data_root, warehouse):
    source = Warehouse.open(spark, str(data_root / "sf0.01"))
    table = cluster_air_quality(source, warehouse)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        source.read(RAW_AIR_QUALITY)
    )
    for partition, files in list_partition_files(table).items():
        columns = ["location_city", "parameter"]
        arrow_tables = (
            pq.read_table(Path(table.path, partition, name), columns=columns)
            for name in files
        )
        rows = (
            tuple(row.values())
            for arrow_table in arrow_tables
            for row in arrow_table.to_pylist()
        )
        cluster_keys = [key for key, _ in groupby(rows)]
        assert len(cluster_keys) == len(set(cluster_keys))
    filtered_df = table.scan().filter("ingest_date = DATE '2026-03-07'")
    assert "PartitionFilters: [isnotnull(ingest_date" in get_physical_plan(filtered_df)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_scope_df = scratch.materialize(spark.range(3))
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    original_paths = set(shared_dir.iterdir())
    with scratch.scratch_scope(spark):
        run_concurrently(spark, scratch.materialize, [spark.range(1), spark.range(2)])
        assert len(set(shared_dir.iterdir()) - original_paths) == 1
    assert set(shared_dir.iterdir()) == original_paths
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(mock_spark)


def test_session_defaults_respect_user_config_and_revert_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = spark.conf.getAll
    with session_defaults(spark, settings):
        with session_defaults(spark, settings):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.getAll == original_conf


def test_landed_files_preserve_payload_bytes(spark, tmp_path, caplog):
    # Synthetic response bodies; some are intentionally invalid JSON.
    bodies = ['{"città":\r\n "🚲"}\n', "[]", "[]", "\ufeff{}", '{"cut', "", None]
    rows = [
        make_response(batch_id, "news", body, http_status=500)
        for batch_id, body in enumerate(bodies)
    ]
    landing_dir = tmp_path / "landing zone"
    assert (
        landing.land_responses(
            create_df_from_spec(spark, FEED_RESPONSES, rows), str(landing_dir)
        )
        == 5
    )
    assert (landing_dir / "news" / "0.json").read_bytes() == bodies[0].encode()

    for invalid_name in ("copy of 1.json", "2.JSON", f"{10**30}.json"):
        (landing_dir / "news" / invalid_name).write_text("{}")
    landed_df = landing.read_landed(spark, str(landing_dir), at("2026-03-08"))
    assert "Skipping 3 file(s)" in caplog.text
    assert collect_sorted_rows(landed_df.select("ingested_at").distinct()) == [
        (at("2026-03-08"),)
    ]
    assert collect_sorted_rows(landing.build_manifest(landed_df)) == [
        (batch_id, "news", len(content), hashlib.md5(content).hexdigest(), batch_id < 3)
        for batch_id, content in enumerate(body.encode() for body in bodies[:5])
    ]
