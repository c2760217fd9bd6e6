"""Timestamp parsing for sender-provided values, and derived calendar columns."""

from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    hour,
    make_date,
    minute,
    month,
    quarter,
    to_date,
    unix_date,
    weekofyear,
    when,
    year,
)
from pyspark.sql.types import StringType

DAY_PARTITION_COLUMNS = ("year", "month", "day")
MONTH_PARTITION_COLUMNS = ("year", "month")

ISO_8601_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)

CALENDAR_FIELDS: dict[str, Callable[[Column | str], Column]] = {
    "event_date": to_date,
    "event_hour": hour,
    "event_minute": minute,
    "event_dayofweek": dayofweek,
    "event_dayname": lambda timestamp: date_format(timestamp, "EEEE"),
    "event_week": weekofyear,
    "event_weekofyear": weekofyear,
    "event_month": month,
    "event_year": year,
    "event_quarter": quarter,
    "year": year,
    "month": month,
    "day": dayofmonth,
    "hour": hour,
}


def read_time(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null for any other input.

    A plain cast would also accept `2024` as a year and `10:15` as a time on the current date, so
    the format is validated first. The cast then rejects invalid dates and times.
    """
    return when(text.rlike(ISO_8601_PATTERN), text.try_cast("timestamp"))


def parse_timestamp_column(df: DataFrame, column_name: str) -> Column:
    """Convert a column of either timestamps or raw ISO 8601 strings to timestamps."""
    is_string = isinstance(df.schema[column_name].dataType, StringType)
    return (
        read_time(col(column_name)) if is_string else col(column_name).cast("timestamp")
    )


def with_parsed_timestamp(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Add `target_col` with the timestamp from `source_col`, parsed once per row.

    The single-element `explode` blocks predicate pushdown of later filters on `target_col`, each
    of which would otherwise parse the string again.
    """
    return df.withColumn(
        target_col, explode(array(parse_timestamp_column(df, source_col)))
    )


def calendar_columns(
    timestamp: Column | str, fields: Iterable[str]
) -> dict[str, Column]:
    """Return the requested calendar fields of a timestamp as a mapping for `withColumns`."""
    return {name: CALENDAR_FIELDS[name](timestamp) for name in fields}


def partition_date() -> Column:
    """Return the date of a year/month/day partition. Filters on it allow partition pruning."""
    return make_date(*DAY_PARTITION_COLUMNS)


def epoch_day(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch. Dates from faulty clocks can overflow Python's `date`."""
    return unix_date(to_date(timestamp))


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC. Defaults to the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)
