"""News feed: articles keyed by the MD5 hash of their URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, transform

from cityflow.feeds.feed import (
    ValidationCheck,
    Feed,
    build_record_batch,
    parse_failure_check,
)
from cityflow.functions.dates import parse_instant
from cityflow.operators.quality import not_null
from cityflow.sources.catalog import RAW_NEWS


def _filter_valid_articles(body: Column) -> Column:
    """Keep articles that have both a URL (needed for the key) and a title (needed for display)."""
    return F.filter(
        body["articles"], lambda item: (item["url"] != "") & (item["title"] != "")
    )


def _flatten(body: Column) -> Column:
    articles = _filter_valid_articles(body)
    return build_record_batch(
        article_id=transform(articles["url"], md5),
        title=articles["title"],
        description=articles["description"],
        url=articles["url"],
        published_at=transform(articles["publishedAt"], parse_instant),
        source_name=articles["source"]["name"],
    )


def _validation_checks(body: Column, records: Column) -> list[ValidationCheck]:
    return [
        parse_failure_check(
            "publishedAt",
            _filter_valid_articles(body)["publishedAt"],
            records["published_at"],
        )
    ]


NEWS = Feed(
    name="news",
    table=RAW_NEWS,
    source="newsapi",
    body_type="""struct<articles: array<struct<
        url: string,
        title: string,
        description: string,
        publishedAt: string,
        source: struct<name: string>>>>""",
    flatten=_flatten,
    faults=_validation_checks,
    rules=not_null("article_id", "title", "url"),
)
