"""Validate approximate aggregations against exact results and ML models on holdout data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, exp, floor, rand, when

from cityflow import defaults
from cityflow.analytics import queries as analytics
from cityflow.functions.dates import timestamp_literal
from cityflow.learning import fine_particles, occupancy, outcomes, topics
from cityflow.learning import queries as learning
from cityflow.sources import catalog
from cityflow.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    create_df_from_spec,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_tables):
    return data_root / "sf0.1" if request.param == "sample" else awkward_tables


@pytest.fixture
def sample(spark, data_root):
    return Warehouse.open(spark, str(data_root / "sf0.01"))


def mean_absolute_error(actual: pd.Series, predicted: pd.Series | float) -> float:
    return (actual - predicted).abs().mean()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_percentile_rank_error_is_within_half_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT location_city, parameter, date_trunc('month', measured_at)::DATE,
               list(value ORDER BY value)
           FROM raw_air_quality WHERE value BETWEEN 0 AND 10000 GROUP BY ALL""",
    )
    estimates_df = analytics.approx_pollutant_percentiles(spark, str(data_dir))
    for row, (*group_key, values) in zip(
        collect_sorted_rows(estimates_df), collect_sorted_rows(exact), strict=True
    ):
        size = len(values)
        assert row[:4] == (*group_key, size)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size), size)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent_at_every_cube_level(
    spark, data_dir
):
    exact = run_sql(
        data_dir,
        """SELECT ['month_category', 'month', 'category', 'all'][grouping(month, category) + 1],
               month, category, count(*), count(DISTINCT persistent_id), count(DISTINCT street_name)
           FROM raw_crime WHERE month IS NOT NULL AND category IS NOT NULL
           GROUP BY CUBE (month, category)""",
    )
    estimates_df = analytics.approx_distinct_cases(spark, str(data_dir))
    for row, expected in zip(
        collect_sorted_rows(estimates_df), collect_sorted_rows(exact), strict=True
    ):
        assert row[:4] == expected[:4]
        assert row[4:] == pytest.approx(expected[4:], rel=0.05)


def test_finds_busiest_streets_when_cardinality_exceeds_sketch_capacity(
    spark, warehouse
):
    street = floor(exp(rand(7) * 14)).cast("string")
    incidents_df = spark.range(300_000, numPartitions=3).select(
        when(col("id") >= 100, "mugging").alias("category"),
        when(col("id") < 299_900, street).alias("street_name"),
    )
    incidents_df.write.parquet(warehouse.table(catalog.RAW_CRIME).path)
    exact = dict(
        collect_sorted_rows(incidents_df.dropna().groupBy("street_name").count())
    )
    total = sum(exact.values())
    assert len(exact) > 50_000

    result_df = analytics.approx_busiest_streets(spark, warehouse.root)
    estimates = dict(collect_sorted_rows(result_df, "street_name", "estimated_rows"))
    assert collect_sorted_rows(
        result_df.select("category", "category_rows").distinct()
    ) == [("mugging", total)]
    assert {name for name, count in exact.items() if count >= 0.001 * total} <= set(
        estimates
    )
    assert all(exact[name] >= 0.0005 * total for name in estimates)
    assert all(
        abs(count - exact[name]) <= 0.0005 * total for name, count in estimates.items()
    )


def test_forecast_scores_every_holdout_day_with_history(spark, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT station_id, snapshot_date, avg(nb_bikes / nb_docks) AS actual,
               lag(actual) OVER (PARTITION BY station_id ORDER BY snapshot_date) AS baseline
           FROM raw_bikepoints WHERE nb_docks > 0 AND nb_bikes BETWEEN 0 AND nb_docks
           GROUP BY station_id, snapshot_date
           QUALIFY baseline IS NOT NULL AND snapshot_date >= DATE '2026-02-15'""",
    )
    rows = collect_sorted_rows(
        learning.forecast_station_occupancy(spark, str(data_dir))
    )
    assert_same_rows([row[:-1] for row in rows], collect_sorted_rows(expected))
    assert rows and all(0 <= row[-1] <= 1 for row in rows)


def test_forecast_beats_last_value_baseline_without_leakage(sample):
    def run_forecast(input_df):
        holidays_df = sample.read(catalog.RAW_BANK_HOLIDAYS)
        return occupancy.forecast(
            input_df, holidays_df, defaults.OCCUPANCY_TRAINING_END
        )

    snapshots_df = sample.read(catalog.RAW_BIKEPOINTS)
    forecast_df = run_forecast(snapshots_df)
    scores = forecast_df.toPandas()
    baseline_error = mean_absolute_error(scores.actual, scores.baseline)
    assert mean_absolute_error(scores.actual, scores.predicted) <= 0.8 * baseline_error

    cutoff_date = date(2026, 2, 25)
    masked_bikes = when(col("snapshot_date") < cutoff_date, col("nb_bikes")).otherwise(
        0
    )
    masked_forecast_df = run_forecast(snapshots_df.withColumn("nb_bikes", masked_bikes))
    before, after = (
        dict(
            collect_sorted_rows(
                df.where(col("snapshot_date") == cutoff_date), "station_id", "predicted"
            )
        )
        for df in (forecast_df, masked_forecast_df)
    )
    assert before and before == pytest.approx(
        {station: after[station] for station in before}
    )


def test_estimates_pm25_for_every_sample_outside_training_set(spark, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT location_id, measured_at, if(observed IS NULL, 'filled', 'holdout'), observed
           FROM (
               SELECT location_id, measured_at, avg(value) FILTER (parameter = 'pm25') AS observed
               FROM raw_air_quality WHERE value BETWEEN 0 AND 10000
               GROUP BY ALL HAVING bool_or(parameter = 'pm10')
           ) WHERE observed IS NULL OR measured_at >= TIMESTAMPTZ '2026-02-22'""",
    )
    rows = collect_sorted_rows(learning.estimate_missing_pm25(spark, str(data_dir)))
    assert_same_rows([row[:-1] for row in rows], collect_sorted_rows(expected))
    assert rows and all(0 <= row[-1] < math.inf for row in rows)


def test_pm25_estimates_halve_baseline_error_without_leakage(sample):
    air_df = sample.read(catalog.RAW_AIR_QUALITY)
    weather_df = sample.read(catalog.RAW_WEATHER)
    training_end = defaults.PM25_TRAINING_END
    is_pm25 = col("parameter") == "pm25"
    is_training = col("measured_at") < timestamp_literal(training_end)
    estimates_df = fine_particles.estimate(air_df, weather_df, training_end)
    holdout = (
        estimates_df.where("role = 'holdout'").select("observed", "estimate").toPandas()
    )
    training_df = air_df.where(is_pm25 & is_training & col("value").between(0, 10_000))
    training_mean = training_df.agg(avg("value")).first()[0]
    baseline_error = mean_absolute_error(holdout.observed, training_mean)
    assert mean_absolute_error(holdout.observed, holdout.estimate) <= baseline_error / 2

    masked_estimates_df = fine_particles.estimate(
        air_df.where(~is_pm25 | is_training), weather_df, training_end
    )
    columns = ["location_id", "measured_at", "estimate"]
    assert_same_rows(
        collect_sorted_rows(masked_estimates_df, *columns),
        collect_sorted_rows(estimates_df, *columns),
    )


INCIDENTS_SQL = r"""
    SELECT crime_id, min(month) AS month, min(category) AS category,
        count(outcome_status) > 0 AS is_resolved
    FROM raw_crime WHERE regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])') GROUP BY crime_id"""


def test_predicts_probability_for_every_holdout_incident(spark, data_dir):
    expected = run_sql(data_dir, f"FROM ({INCIDENTS_SQL}) WHERE month >= '2025-12'")
    rows = collect_sorted_rows(learning.predict_crime_outcome(spark, str(data_dir)))
    assert [row[:-1] for row in rows] == collect_sorted_rows(expected)
    assert rows and all(0 <= row[-1] <= 1 for row in rows)


def test_outcome_model_beats_category_baseline_without_leakage(sample):
    crime_df = sample.read(catalog.RAW_CRIME)
    training_end = defaults.OUTCOME_TRAINING_END
    predictions = (
        outcomes.predict(crime_df, training_end).toPandas().sort_values("crime_id")
    )
    training = run_sql(
        sample.root, f"FROM ({INCIDENTS_SQL}) WHERE month < '{training_end}'"
    ).to_pandas()
    resolution_rates = (
        training.fillna({"category": ""}).groupby("category").is_resolved.mean()
    )
    baseline = (
        predictions.category.fillna("")
        .map(resolution_rates)
        .fillna(training.is_resolved.mean())
    )
    labels = predictions.is_resolved
    assert roc_auc(labels, predictions.probability) > roc_auc(labels, baseline)
    assert predictions.probability.mean() == pytest.approx(labels.mean(), abs=0.03)

    masked_outcome = when(col("month") < training_end, col("outcome_status"))
    masked_df = crime_df.withColumn("outcome_status", masked_outcome)
    masked_predictions = (
        outcomes.predict(masked_df, training_end).toPandas().sort_values("crime_id")
    )
    assert list(masked_predictions.probability) == pytest.approx(
        list(predictions.probability), abs=0.01
    )


def test_station_clusters_are_compact_and_converged(spark, sample):
    means = run_sql(
        sample.root,
        """SELECT station_id, isodow(snapshot_date) AS day, avg(nb_bikes / nb_docks) AS mean
           FROM raw_bikepoints WHERE nb_docks > 0 AND nb_bikes BETWEEN 0 AND nb_docks
           GROUP BY ALL""",
    )
    profiles = (
        means.to_pandas()
        .pivot(index="station_id", columns="day", values="mean")
        .dropna()
    )
    result = learning.cluster_station_profiles(spark, sample.root).toPandas()
    result = result.set_index("station_id").sort_index()
    assert list(result.index) == list(profiles.index)
    assert list(result.weekday_occupancy) == pytest.approx(
        list(profiles.loc[:, :5].mean(axis=1))
    )
    assert list(result.weekend_occupancy) == pytest.approx(
        list(profiles.loc[:, 6:].mean(axis=1))
    )

    centroids = profiles.groupby(result.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = np.square(
        profiles.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.cluster).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= np.square(profiles - profiles.mean()).to_numpy().sum() / 4
    )


@pytest.mark.parametrize("bikes", [[1], [1, 2], [1, 2, 3], [1, 1, 1, 2, 2, 2]], ids=str)
def test_handles_fewer_distinct_items_than_clusters(spark, bikes):
    snapshots = [
        {
            "station_id": f"{n}",
            "snapshot_date": date(2026, 3, day),
            "nb_bikes": count,
            "nb_docks": 9,
        }
        for n, count in enumerate(bikes)
        for day in range(1, 8)
    ]
    clusters_df = occupancy.cluster_by_usage(
        create_df_from_spec(spark, catalog.RAW_BIKEPOINTS, snapshots)
    )
    article_topics = compute_topics(spark, ["ferry" + "s" * count for count in bikes])
    for labels in (
        [
            cluster
            for _, cluster in collect_sorted_rows(clusters_df, "station_id", "cluster")
        ],
        article_topics,
    ):
        assert (
            len(set(zip(bikes, labels, strict=True)))
            == len(set(labels))
            == len(set(bikes))
        )


def compute_topics(spark, titles):
    rows = [
        {"article_id": f"{index:04}", "title": title}
        for index, title in enumerate(titles)
    ]
    topics_df = topics.assign_topics(create_df_from_spec(spark, catalog.RAW_NEWS, rows))
    return [
        row[1:]
        for row in collect_sorted_rows(topics_df, "article_id", "topic", "topic_terms")
    ]


def generate_random_words(rng, count):
    return " ".join(
        "".join(rng.choices("bcdfghklmnprstaeiou", k=8)) for _ in range(count)
    )


def test_three_equally_frequent_themes_produce_three_topics(spark):
    rng = random.Random(1)
    themes = ["ferry harbour pier", "helmet lane safety", "air smog warning"]
    assignments = compute_topics(
        spark, [f"{theme} {generate_random_words(rng, 2)}" for theme in themes * 30]
    )
    assert [terms.replace(",", "") for _, terms in assignments] == themes * 30
    assert {topic for topic, _ in assignments} == {1, 2, 3}


def test_detects_rare_topic_in_large_vocabulary_of_more_frequent_terms(spark):
    rng = random.Random(2)
    other_titles = [generate_random_words(rng, 5_000) for _ in range(5)] * 8
    assert set(compute_topics(spark, ["ferry harbour"] * 7 + other_titles)[:7]) == {
        (6, "ferry, harbour")
    }


def test_topics_separate_themes_and_label_articles_without_tokens_as_other(spark):
    # Synthetic articles whose topic terms appear only at the end of a long description.
    themes = [
        "ferry harbour",
        "helmet safety",
        "smog warning",
        "tram fares",
        "bridge repairs",
    ]
    rng = random.Random(5)
    articles = [
        {"article_id": f"{index}", "description": f"<p>{'and so on ' * 300}{theme}"}
        for index, theme in enumerate(rng.sample(themes * 12, 60))
    ]
    edge_cases = [
        articles[0],
        {"article_id": "blank"},
        {"article_id": "emoji", "title": "🚲 42"},
    ]
    topics_df = topics.assign_topics(
        create_df_from_spec(spark, catalog.RAW_NEWS, articles + edge_cases)
    )
    labels = dict(collect_sorted_rows(topics_df, "article_id", "topic_terms"))
    assert topics_df.count() == 62
    assert labels["blank"] == labels["emoji"] == topics.OTHER_LABEL
    for article in articles:
        expected_terms = article["description"].split()[-2:]
        assert set(labels[article["article_id"]].split(", ")) == set(expected_terms)


def test_topics_match_sample_article_subjects(spark, data_root):
    news_df = Warehouse.open(spark, str(data_root / "sf0.1")).read(catalog.RAW_NEWS)
    topics_df = topics.assign_topics(news_df).join(news_df.drop("title"), "article_id")
    subject_counts = defaultdict(Counter)
    for topic, description in collect_sorted_rows(topics_df, "topic", "description"):
        if subject_match := re.search(r"On the ([^:]+):", description or ""):
            subject_counts[topic][subject_match[1]] += 1
    dominant_subject_total = sum(
        max(counts.values()) for counts in subject_counts.values()
    )
    assert dominant_subject_total >= 0.8 * sum(
        counts.total() for counts in subject_counts.values()
    )
