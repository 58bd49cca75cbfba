"""End-to-end CLI tests, from ingesting landed files to running data tests on the marts."""

from __future__ import annotations

import json

import pytest

from cityflow.cli import main
from cityflow.models.city_conditions import MART_CITY_CONDITIONS
from cityflow.models.safety_overview import MART_SAFETY_OVERVIEW
from cityflow.plans.quarantine import DEAD_LETTERS
from cityflow.registry import discover_queries
from cityflow.sources.catalog import ARCHIVE_RESPONSES, RAW_CRIME, RAW_WEATHER
from cityflow.sources.warehouse import Warehouse
from cityflow.streaming.loads import STATION_STATUS
from tests import payloads
from tests.support import make_response, collect_sorted_rows, create_df_from_spec


def test_daily_pipeline_runs_from_landed_files(spark, warehouse, tmp_path, capsys):
    def run_cli(command, *options):
        return main([command, warehouse.root, *map(str, options)], spark)

    payloads_by_feed = {
        "weather": payloads.weather(),
        "air_quality": payloads.air(),
        "bikepoints": [payloads.station()],
        "crime": [payloads.incident(1), payloads.incident(1)],
    }
    landing_dir = tmp_path / "landed"
    for i, (feed, body) in enumerate(payloads_by_feed.items()):
        (landing_dir / feed).mkdir(parents=True)
        (landing_dir / feed / f"{i}.json").write_text(json.dumps(body, indent=2))

    assert (
        run_cli("daily", "--landed", landing_dir, "--city", "Ashby", "--site", 0) == 0
    )
    mart_rows = collect_sorted_rows(warehouse.read(MART_CITY_CONDITIONS).drop("date"))
    assert mart_rows == [(5.0, 10.0, ["no2", "o3", "pm10", "pm25"])]

    assert run_cli("test") == 1
    assert "unique stg_crime.crime_id: 1 failure(s)" in capsys.readouterr().out

    assert run_cli("stream", "station-status") == 0
    assert collect_sorted_rows(warehouse.read(STATION_STATUS), "station_id") == [
        ("Dock_1",)
    ]

    assert (
        run_cli("query", "reconcile_runs_with_tables", "--output", tmp_path / "report")
        == 0
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "report")), "verdict")
        == [("match",)] * 4
    )


def test_maintenance_commands_run_on_imported_warehouse(spark, data_root, tmp_path):
    imported_warehouse = Warehouse(spark, str(tmp_path / "city"))
    commands = [
        ["init", "--from", str(data_root / "sf0.001")],
        ["quarantine", "--export", str(tmp_path / "repairs")],
        ["replace-forecasts"],
        ["revise-outcomes"],
        ["compact"],
        ["cluster-air"],
        ["update-safety"],
        ["alerts", "--threshold", "1"],
    ]
    for command, *options in commands:
        assert main([command, imported_warehouse.root, *options], spark) == 0
    nonempty_payload_count = (
        imported_warehouse.read(DEAD_LETTERS).filter("payload <> ''").count()
    )
    assert len(list(tmp_path.glob("repairs/*/*.json"))) == nonempty_payload_count
    incident_count = (
        imported_warehouse.read(MART_SAFETY_OVERVIEW)
        .groupBy()
        .sum("incident_count")
        .first()[0]
    )
    assert incident_count == imported_warehouse.read(RAW_CRIME).count() > 0


def test_backfill_requires_date_range(spark, warehouse):
    archive_df = create_df_from_spec(
        spark, ARCHIVE_RESPONSES, [make_response(1, "weather", payloads.weather())]
    )
    warehouse.table(ARCHIVE_RESPONSES).append(archive_df)
    with pytest.raises(SystemExit, match="--weather-dates"):
        main(["backfill", warehouse.root], spark)
    main(
        ["backfill", warehouse.root, "--weather-dates", "2026-03-01", "2026-03-08"],
        spark,
    )
    assert warehouse.read(RAW_WEATHER).count() == 2


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    assert "None" not in descriptions.values()
