"""Default dates for the predefined queries, fixed so that results do not depend on the run date."""

from datetime import date, datetime, timezone

NOW = datetime(2025, 1, 2, 21, tzinfo=timezone.utc)
TODAY = NOW.date()
# Reference date for recency calculations in the full reload.
YEAR_END = date(2024, 12, 31)
LOADED_THROUGH = date(2024, 12, 15)
DELIVERY_CUTOFFS = (
    datetime(2024, 12, 1, tzinfo=timezone.utc),
    datetime(2024, 12, 16, tzinfo=timezone.utc),
)
TRAINING_CUTOFF = datetime(2024, 12, 20, tzinfo=timezone.utc)
