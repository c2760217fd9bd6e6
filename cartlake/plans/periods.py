"""Event-time ranges and the load settings that select them."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, to_date

from cartlake.functions.times import (
    DAY_PARTITION_COLUMNS,
    as_utc,
    partition_date,
    parse_timestamp_column,
)

log = logging.getLogger(__name__)

MODES = ("incremental", "full", "today", "last_hours")
DEFAULT_HIGH_WATER_MARK = date(2024, 1, 1)
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An event-time range from `start` through the end of `last_day`. `None` means unbounded."""

    start: datetime | None = None
    last_day: date | None = None

    @classmethod
    def days(cls, first_day: date, last_day: date | None = None) -> "Period":
        """Return a period of whole UTC days, inclusive of both ends."""
        return cls(datetime.combine(first_day, time.min, timezone.utc), last_day)

    @classmethod
    def after(cls, day: date) -> "Period":
        """Return all days after `day`. Empty for `date.max`, which faulty clocks often report."""
        return (
            cls.days(day + ONE_DAY) if day < date.max else cls.days(day, day - ONE_DAY)
        )

    def of(self, events_df: DataFrame) -> DataFrame:
        """Filter events to the period, with partition pruning on tables partitioned by day."""
        return events_df.filter(self.covers(events_df))

    def covers(self, events_df: DataFrame) -> Column:
        """Return a predicate that is true for events within the period."""
        event_time = parse_timestamp_column(events_df, "event_timestamp")
        event_date = (
            partition_date()
            if set(DAY_PARTITION_COLUMNS) <= set(events_df.columns)
            else to_date(event_time)
        )
        in_period = lit(True)
        if self.start is not None:
            in_period &= event_date >= lit(self.start.date())
            if self.start.time() != time.min:
                in_period &= event_time >= lit(self.start)
        if self.last_day is not None:
            in_period &= event_date <= lit(self.last_day)
        return in_period


@dataclass(frozen=True)
class LoadSettings:
    """Settings that determine which Bronze rows a Silver load reads.

    Attributes:
        mode: `incremental` reads the days after the high-water mark, `today` the current day,
            `last_hours` everything since `hours_back` hours ago, and `full` all rows.
        now: Overrides the current time, for backfills. Defaults to the system clock.
        hours_back: The number of hours that `last_hours` looks back.
        lookback_days: Already loaded days that `incremental` rereads to pick up late events.
        cap_progress: Cap the high-water mark at the last complete day. Otherwise, one event dated
            years ahead by a faulty clock makes later incremental loads skip everything.
        replace: Overwrite the period in Silver and rebuild the marts, instead of appending to
            both. `today` and `full` always do this.
    """

    mode: str = "incremental"
    now: datetime | None = None
    hours_back: int = 1
    lookback_days: int = 0
    cap_progress: bool = False
    replace: bool = False

    def today(self) -> date:
        """Return the current UTC date."""
        return as_utc(self.now).date()

    def resolve(self, high_water_mark: date | None) -> tuple[str, Period]:
        """Return the effective mode and its period. Unknown modes fall back to a full load."""
        if self.mode == "incremental":
            cutoff_date = (
                high_water_mark - self.lookback_days * ONE_DAY
                if high_water_mark
                else DEFAULT_HIGH_WATER_MARK
            )
            return self.mode, Period.after(cutoff_date)
        if self.mode == "today":
            return self.mode, Period.days(self.today(), self.today())
        if self.mode == "last_hours":
            return self.mode, Period(
                as_utc(self.now) - timedelta(hours=self.hours_back)
            )
        if self.mode != "full":
            log.warning("Unknown load mode %r; loading everything", self.mode)
        return "full", Period()


FULL_LOAD = LoadSettings("full")
INCREMENTAL_LOAD = LoadSettings("incremental")
