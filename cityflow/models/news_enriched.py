"""The news mart: articles enriched with attributes of the home country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cityflow.defaults import HOME_COUNTRY
from cityflow.sources.table import TableSpec

MART_NEWS_ENRICHED = TableSpec(
    "mart_news_enriched",
    {
        "ingested_at": "timestamp",
        "article_id": "string",
        "title": "string",
        "description": "string",
        "url": "string",
        "published_at": "timestamp",
        "source_name": "string",
        "is_recent": "boolean",
        "_source": "string",
        "country_name": "string",
        "region": "string",
        "population": "bigint",
    },
)


def news_enriched(
    news: DataFrame,
    countries: DataFrame,
    country_code: str = HOME_COUNTRY,
    recent_only: bool = False,
) -> DataFrame:
    """Build the mart from staged news and countries. It is empty if the country is not found.

    Country codes are unique, so the attributes come from a scalar subquery, which avoids joining
    or shuffling the articles.
    """
    country = countries.filter(col("country_code") == country_code)
    attributes = country.select(struct("country_name", "region", "population")).scalar()
    articles = news.filter("is_recent") if recent_only else news
    enriched = articles.withColumn("country", attributes).filter(
        col("country").isNotNull()
    )
    return enriched.select("*", "country.*").select(*MART_NEWS_ENRICHED.columns)
