"""The end-to-end daily job, from feed responses to marts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cityflow.feeds.responses import is_accepted
from cityflow.models import build
from cityflow.plans.ingest import load_responses
from cityflow.sources.catalog import RAW_CRIME
from cityflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Result of the daily job: the outcome of each response and the mart build status."""

    outcomes: DataFrame
    marts_rebuilt: bool
    mart_error: Exception | None = None


def run_daily_job(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime
) -> DailyRun:
    """Load every feed, then rebuild the marts if a crime response was accepted.

    Crime is the last feed to be fetched each day, so its arrival marks the day as complete.
    A failed mart build is reported in the result and does not roll back the loads.
    """
    outcomes = load_responses(warehouse, responses)
    if outcomes.filter(is_accepted() & (col("table_name") == RAW_CRIME.name)).isEmpty():
        build.register_staging_views(warehouse, as_of)
        return DailyRun(outcomes, marts_rebuilt=False)
    try:
        build.build_models(warehouse, warehouse, as_of)
    except Exception as error:
        logger.exception("The marts of %s could not be rebuilt", warehouse.root)
        return DailyRun(outcomes, marts_rebuilt=False, mart_error=error)
    return DailyRun(outcomes, marts_rebuilt=True)
