"""Payload schemas, flattening logic and quality rules for the seven feeds."""

from cityflow.feeds.air_quality import AIR_QUALITY, AIR_QUALITY_ARCHIVE
from cityflow.feeds.bank_holidays import BANK_HOLIDAYS
from cityflow.feeds.bikepoints import BIKEPOINTS
from cityflow.feeds.countries import COUNTRIES
from cityflow.feeds.crime import CRIME
from cityflow.feeds.feed import Feed
from cityflow.feeds.news import NEWS
from cityflow.feeds.weather import WEATHER, WEATHER_ARCHIVE

DAILY_FEEDS = (WEATHER, AIR_QUALITY, NEWS, COUNTRIES, BIKEPOINTS, BANK_HOLIDAYS, CRIME)
INSERT_ONLY_FEEDS = tuple(feed for feed in DAILY_FEEDS if not feed.replaces_stored)
ARCHIVE_FEEDS = (WEATHER_ARCHIVE, AIR_QUALITY_ARCHIVE, CRIME)

__all__ = [
    "AIR_QUALITY",
    "AIR_QUALITY_ARCHIVE",
    "ARCHIVE_FEEDS",
    "BANK_HOLIDAYS",
    "BIKEPOINTS",
    "COUNTRIES",
    "CRIME",
    "DAILY_FEEDS",
    "INSERT_ONLY_FEEDS",
    "NEWS",
    "WEATHER",
    "WEATHER_ARCHIVE",
    "Feed",
]
