"""Test the physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from cityflow.feeds import CRIME, DAILY_FEEDS
from cityflow.feeds.responses import (
    get_accepted_records,
    check_responses,
    quality_report,
)
from cityflow.models import staging
from cityflow.models.news_enriched import news_enriched
from cityflow.operators import merge
from cityflow.operators.relational import (
    broadcast_if_small,
    prefilter_by_keys,
    filter_by_batch_bounds,
)
from cityflow.plans.quarantine import dead_letters
from cityflow.registry import discover_queries
from cityflow.session import session_defaults
from cityflow.sources.catalog import FEED_RESPONSES, RAW_NEWS, RAW_WEATHER
from cityflow.sources.warehouse import Warehouse
from tests.support import (
    at,
    corrupt_parquet_pages,
    get_physical_plan,
    collect_sorted_rows,
    create_df_from_spec,
)

QUERIES = discover_queries()


@pytest.fixture
def sample(spark, data_root):
    return Warehouse.open(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("judge", [check_responses, quality_report, dead_letters])
def test_large_input_validation_scans_and_parses_once_without_shuffle(
    spark, sample, judge
):
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        plan = get_physical_plan(judge(sample.read(FEED_RESPONSES), DAILY_FEEDS))
    assert plan.count("FileScan") == 1
    assert plan.count("from_json") == len(DAILY_FEEDS)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "choose", [merge.first_response, merge.first_copy, merge.last_copy]
)
def test_deduplication_applies_partial_limit_before_shuffle(sample, choose):
    plan = get_physical_plan(
        choose(
            get_accepted_records(sample.read(FEED_RESPONSES), CRIME), CRIME.table.key
        )
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("from_json") == 1


def test_merge_skips_data_outside_batch_bounds(spark, warehouse):
    def make_weather_df(*days):
        rows = [{"forecast_date": at(day), "ingested_at": at(day)} for day in days]
        return create_df_from_spec(spark, RAW_WEATHER, rows)

    table = warehouse.table(RAW_WEATHER)
    table.append(make_weather_df("2026-01-01", "2026-03-01"))
    corrupt_parquet_pages(*Path(table.path, "ingest_date=2026-01-01").glob("*.parquet"))
    filtered_df = filter_by_batch_bounds(
        table.read(), make_weather_df("2026-02-27", "2026-03-02"), RAW_WEATHER.key
    )
    assert collect_sorted_rows(filtered_df, "forecast_date") == [(at("2026-03-01"),)]


def test_existing_hash_keys_are_prefiltered_before_shuffle(
    spark, warehouse, monkeypatch
):
    def make_articles_df(ids):
        return create_df_from_spec(
            spark, RAW_NEWS, [{"article_id": f"{article_id:x}"} for article_id in ids]
        )

    table = warehouse.table(RAW_NEWS)
    batch_df = make_articles_df([0, 7, 4_999, 9_999])
    table.append(make_articles_df(range(5_000)))
    assert prefilter_by_keys(table.read(), batch_df, RAW_NEWS.key).count() == 3

    monkeypatch.setattr(
        merge.journal, "prepare_append", lambda _, df: get_physical_plan(df)
    )
    scan_stage_plan = merge.prepare_insert(
        table, batch_df.selectExpr("*", "1 AS batch_id")
    )
    scan_stage_plan = scan_stage_plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert re.search("BroadcastHashJoin .* LeftSemi", scan_stage_plan)


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_max_rows(spark, rows, join):
    right_df = broadcast_if_small(spark.range(rows), max_rows=10)
    assert join in get_physical_plan(spark.range(1000).join(right_df, "id"))


@pytest.mark.parametrize("name", ["top_theft_streets", "news_weekly_terms"])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample, name):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(QUERIES[name](spark, sample.root)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES["pollution_episodes"](spark, sample.root))
    assert "EqualTo(parameter,pm25)" in plan and "GreaterThan(value,25.0)" in plan
    assert (
        "struct<location_id:bigint,parameter:string,value:double,measured_at:timestamp>"
        in plan
    )


def test_articles_are_enriched_without_a_join_or_a_shuffle(sample):
    views = staging.staging_views(sample, at("2026-03-08"))
    plan = get_physical_plan(news_enriched(views["stg_news"], views["stg_countries"]))
    assert not re.search("Join|Exchange", plan)
