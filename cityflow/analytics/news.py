"""News reports: latest articles, publisher rankings and trending headline terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    unix_date,
)

from cityflow.functions.dates import utc_date, week_start
from cityflow.functions.text import words
from cityflow.operators.ranking import top_rows, with_rank_and_total

MIN_TERM_LENGTH = 4


def _publication_week() -> Column:
    return week_start(utc_date("published_at")).alias("week_start")


def latest(news: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest articles, numbered from 1. Each task emits only its top ``limit`` rows."""
    article_cols = ["article_id", "title", "url", "source_name"]
    sort_order = [desc_nulls_last("published_at"), *map(asc_nulls_last, article_cols)]
    latest_articles = (
        news.select(*article_cols, "published_at").orderBy(*sort_order).limit(limit)
    )
    position = row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return latest_articles.select(position.alias("position"), "*")


def rank_weekly_publishers(news: DataFrame) -> DataFrame:
    """Rank publishers by distinct articles per week and compute their share of the weekly total."""
    publisher_counts = (
        news.dropna(subset=["published_at"])
        .groupBy(_publication_week(), "source_name")
        .agg(
            count_distinct("article_id").alias("articles"),
            F.max("published_at").alias("latest_published_at"),
        )
    )
    return with_rank_and_total(publisher_counts, ["week_start"], "articles").select(
        "week_start",
        "source_name",
        "articles",
        (col("articles") / col("group_total") * 100).alias("share_pct"),
        col("rank").alias("week_rank"),
        "latest_published_at",
    )


def find_trending_terms(news: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top headline terms by week-over-week increase in article count."""
    term = explode(array_distinct(words(col("title"), MIN_TERM_LENGTH)))
    term_counts = (
        news.dropna(subset=["published_at"])
        .select(_publication_week(), "article_id", term.alias("term"))
        .groupBy("term", "week_start")
        .agg(count_distinct("article_id").alias("articles"))
    )
    prev_week_window = (
        Window.partitionBy("term").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    term_trends = term_counts.withColumn(
        "previous_articles", coalesce(F.sum("articles").over(prev_week_window), lit(0))
    )
    weekly_change = col("articles") - col("previous_articles")
    top_terms = top_rows(
        term_trends, ["week_start"], [weekly_change.desc(), "term"], limit
    )
    return top_terms.select(
        "week_start", "position", "term", "articles", "previous_articles"
    )
