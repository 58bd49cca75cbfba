"""Default parameters for the predefined queries."""

from datetime import UTC, date, datetime

HOME_COUNTRY = "GB"
HOME_DIVISION = "england-and-wales"

# As-of timestamps for reports before and after the pending responses are loaded.
AS_OF = datetime(2026, 3, 8, tzinfo=UTC)
AS_OF_AFTER_LOAD = datetime(2026, 3, 16, tzinfo=UTC)

# Backfill periods.
WEATHER_BACKFILL_START = date(2026, 1, 1)
WEATHER_BACKFILL_END = date(2026, 3, 7)
AIR_BACKFILL_DAYS = 60
CRIME_BACKFILL_MONTHS = ("2025-11", "2025-12", "2026-01", "2026-02")

# Ingestion-time cutoffs for incremental updates of the safety mart.
MART_UPDATE_TIMES = (
    datetime(2025, 12, 1, tzinfo=UTC),
    datetime(2026, 2, 1, tzinfo=UTC),
)

# Cutoffs between each model's training and scoring periods.
OCCUPANCY_TRAINING_END = date(2026, 2, 15)
PM25_TRAINING_END = datetime(2026, 2, 22, tzinfo=UTC)
OUTCOME_TRAINING_END = "2025-12"
