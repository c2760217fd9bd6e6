"""Full loads of Silver events and sessions, plus rejected rows and run statistics."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import events, sessions
from cartlake.operators.validation import WIDE_VALIDATION
from cartlake.plans.silver import BATCH, LEAN, WIDE, SilverLoad
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table


def lean_events(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite lean events with the latest valid version of each event, plus calendar columns."""
    load = SilverLoad(
        Lake.at(spark, lake_root),
        read_raw_table(spark, source_dir, "user_events"),
        LEAN,
    )
    load.store_events()
    return load.all_events()


def wide_events(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite wide events in both lake roots, enriched with flags, categories and defaults."""
    lake = Lake.mirrored_at(spark, lake_root)
    load = SilverLoad(lake, read_raw_table(spark, source_dir, "user_events"), WIDE)
    load.store_events()
    return load.all_events()


def batch_events(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite batch export events, deduplicated by business key, and log dropped row counts."""
    lake = Lake.mirrored_at(spark, lake_root)
    load = SilverLoad(lake, read_raw_table(spark, source_dir, "session_events"), BATCH)
    load.store_events()
    load.report()
    return load.all_events()


def lean_sessions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite lean sessions with the start time, end time and event count of each session."""
    events_df = events.lean_events(
        read_raw_table(spark, source_dir, "user_events"), through="user_id"
    )
    return Lake.at(spark, lake_root).silver_sessions.replace(
        sessions.lean_sessions(events_df)
    )


def wide_sessions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite wide sessions in both lake roots, including engagement and cart abandonment."""
    events_df = events.wide_events(read_raw_table(spark, source_dir, "user_events"))
    return Lake.mirrored_at(spark, lake_root).silver_sessions.replace(
        sessions.wide_sessions(events_df)
    )


def batch_sessions(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite batch export sessions, which are the input to customer segmentation."""
    events_df = events.batch_events(read_raw_table(spark, source_dir, "session_events"))
    return Lake.at(spark, lake_root).silver_sessions.replace(
        sessions.batch_sessions(events_df)
    )


def rejected_events(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine the full rows that fail validation and return their keys and rejection reason."""
    rejected_df = WIDE_VALIDATION.rejected(
        read_raw_table(spark, source_dir, "user_events")
    )
    quarantined_df = Lake.at(spark, lake_root).quarantine("events").replace(rejected_df)
    output_columns = (
        "event_id",
        "user_id",
        "session_id",
        "action",
        "event_timestamp",
        events.INGESTION_TIME_COLUMN,
    )
    return quarantined_df.select(*output_columns, "reason")


def run_statistics(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run a full load of wide Silver and report the rows read, dropped and written per stage."""
    load = SilverLoad(
        Lake.at(spark, lake_root),
        read_raw_table(spark, source_dir, "user_events"),
        WIDE,
    )
    return load.run().report().to_frame(spark)
