"""Incremental Silver loads, and tables that are updated after each delivery."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.marts.hourly import EVENT_MONTH_COLUMNS
from cartlake.plans import bronze, deliveries
from cartlake.plans.periods import INCREMENTAL_LOAD, LoadSettings
from cartlake.plans.silver import LEAN, WIDE, SilverLoad
from cartlake.queries.defaults import DELIVERY_CUTOFFS, LOADED_THROUGH, NOW
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table

IDENTITY_COLUMNS = ("event_id", "user_id", "session_id", "event_timestamp")
LEAN_OUTPUT_COLUMNS = (*IDENTITY_COLUMNS, "action", "event_date")
WIDE_OUTPUT_COLUMNS = (
    *IDENTITY_COLUMNS,
    "action_category",
    "device_type",
    "is_bot",
    "price",
)


def load_new_days(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    loaded_through: date = LOADED_THROUGH,
    settings: LoadSettings = INCREMENTAL_LOAD,
) -> DataFrame:
    """Ingest raw events into Bronze, append new days to lean Silver and return the added rows.

    `loaded_through` is the initial high-water mark, used only if the lake has none saved.
    """
    lake = Lake.at(spark, lake_root)
    bronze_df = bronze.overwrite_raw_table(
        lake.bronze_events, read_raw_table(spark, source_dir, "user_events")
    )
    if lake.progress.read() is None:
        lake.progress.save(loaded_through)
    return _select_loaded_rows(
        SilverLoad(lake, bronze_df, LEAN, settings), LEAN_OUTPUT_COLUMNS
    )


def load_today(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Refresh the wide events for the current day only."""
    raw_df = read_raw_table(spark, source_dir, "user_events")
    settings = LoadSettings("today", now)
    return _select_loaded_rows(
        SilverLoad(Lake.at(spark, lake_root), raw_df, WIDE, settings),
        WIDE_OUTPUT_COLUMNS,
    )


def load_last_hours(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
    hours_back: int = 1,
) -> DataFrame:
    """Load the wide events with an event time at or after `hours_back` hours before `now`."""
    raw_df = read_raw_table(spark, source_dir, "user_events")
    settings = LoadSettings("last_hours", now, hours_back)
    return _select_loaded_rows(
        SilverLoad(Lake.at(spark, lake_root), raw_df, WIDE, settings),
        WIDE_OUTPUT_COLUMNS,
    )


def upsert_events(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Upsert raw events into lean Silver in ingestion order. The result matches a full reload."""
    events_table = Lake.at(spark, lake_root).silver_events
    raw_df = read_raw_table(spark, source_dir, "user_events")
    for delivery_number, delivery_df in deliveries.split_by_ingestion_time(
        raw_df, cutoffs
    ):
        merge_result = deliveries.merge_delivery(
            events_table, delivery_df, delivery_number
        )
    return merge_result.events.select(
        *LEAN_OUTPUT_COLUMNS, "first_delivery", "winning_delivery"
    )


def merge_sessions(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Update lean sessions incrementally, handling late events and sessions spanning deliveries."""
    lake = Lake.at(spark, lake_root)
    for merge_result in _merge_key_columns(
        lake, read_raw_table(spark, source_dir, "user_events"), cutoffs
    ):
        sessions_df = deliveries.refresh_sessions(lake.silver_sessions, merge_result)
    return sessions_df


def refresh_hourly_metrics(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Refresh the lean hourly mart, recomputing only the hours affected by each delivery."""
    lake = Lake.at(spark, lake_root)
    for merge_result in _merge_key_columns(
        lake, read_raw_table(spark, source_dir, "user_events"), cutoffs
    ):
        hourly_df = deliveries.refresh_hours(
            lake.gold("hourly_metrics", EVENT_MONTH_COLUMNS), merge_result
        )
    return hourly_df


def _select_loaded_rows(load: SilverLoad, columns: Sequence[str]) -> DataFrame:
    load.run(with_sessions=False)
    high_water_mark = lit(load.lake.progress.read()).cast("date")
    return load.added().select(*columns, high_water_mark.alias("saved_progress"))


def _merge_key_columns(
    lake: Lake, raw_df: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[deliveries.MergedDelivery]:
    """Merge only event IDs and timestamps, which are all that sessions and hourly metrics need."""
    index_table = lake.silver("event_index", lake.silver_events.partition_by)
    for delivery_number, delivery_df in deliveries.split_by_ingestion_time(
        raw_df, cutoffs
    ):
        yield deliveries.merge_delivery(
            index_table, delivery_df, delivery_number, through="user_id"
        )
