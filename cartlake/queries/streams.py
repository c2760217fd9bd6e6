"""Streaming jobs that run over archived topics until the backlog is fully consumed."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartlake.functions.measures import aggregate_measures, total
from cartlake.functions.times import DAY_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS
from cartlake.plans.layout import summarise_daily_layout
from cartlake.schemas import ORDER, USER_EVENT_SCHEMA
from cartlake.sources.lake import Lake
from cartlake.sources.raw import get_raw_topic
from cartlake.streaming import checkouts, ingest, realtime
from cartlake.streaming.supervisor import Streams
from cartlake.streaming.windows import (
    EVENT_TIMING,
    MAX_CLOCK_LEAD,
    METRIC_TIMING,
    Timing,
)

EVENTS = "event_messages"
ORDERS = "order_messages"
METRICS = "metric_messages"
# Clock skew cannot make other messages late within one micro-batch, so trust all event times.
EVENTS_AS_SENT = EVENT_TIMING.trusting_clocks()
METRICS_AS_SENT = METRIC_TIMING.trusting_clocks()


def events_to_bronze(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    batch_limit: int | None = ingest.BATCH_LIMIT,
) -> DataFrame:
    """Ingest the event topic into Bronze, one row per message, and return the table."""
    with _create_draining_streams(spark, lake_root) as streams:
        events_sink = ingest.land_events(
            streams, get_raw_topic(source_dir, EVENTS), batch_limit=batch_limit
        )
    return events_sink.read().select(*USER_EVENT_SCHEMA.names, *DAY_PARTITION_COLUMNS)


def events_in_sized_files(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    rows_per_file: int = ingest.ROWS_PER_FILE,
) -> DataFrame:
    """Ingest events, scaling the file count with batch size, and return row and file counts."""
    topic = get_raw_topic(source_dir, EVENTS)
    with _create_draining_streams(spark, lake_root) as streams:
        events_sink = ingest.land_events(
            streams, topic, batch_limit=None, rows_per_file=rows_per_file
        )
    return summarise_daily_layout(events_sink.table).drop("price_sum")


def orders_to_bronze(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    batch_limit: int | None = ingest.BATCH_LIMIT,
) -> DataFrame:
    """Ingest orders into Bronze with nested line items and net amount, and return the table."""
    with _create_draining_streams(spark, lake_root) as streams:
        orders_sink = ingest.land_orders(
            streams, get_raw_topic(source_dir, ORDERS), batch_limit=batch_limit
        )
    return orders_sink.read().select(
        *ORDER.names, "net_amount", *MONTH_PARTITION_COLUMNS
    )


def json_landing(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Archive the event topic as JSON Lines, and count the archived and quarantined messages."""
    with _create_draining_streams(spark, lake_root) as streams:
        ingest.archive_json(streams, get_raw_topic(source_dir, EVENTS))
    return ingest.summarise_archive(streams.lake)


def events_to_silver(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream cleaned, deduplicated events directly from the topic into Silver."""
    with _create_draining_streams(spark, lake_root) as streams:
        events_sink = ingest.stream_events_to_silver(
            streams, get_raw_topic(source_dir, EVENTS), batch_limit=None
        )
    key_columns = ("event_id", "user_id", "session_id", "event_timestamp")
    detail_columns = (
        "action",
        "product_id",
        "price",
        "device",
        "browser",
        "country",
        "event_date",
    )
    return events_sink.read().select(*key_columns, *detail_columns)


def progress_monitor(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    batch_limit: int | None = ingest.BATCH_LIMIT,
) -> DataFrame:
    """Ingest all three topics concurrently, and report each stream's batches and final status."""
    streams = _create_draining_streams(spark, lake_root)
    jobs = {
        EVENTS: ingest.land_events,
        ORDERS: ingest.land_orders,
        METRICS: ingest.land_metrics,
    }
    try:
        for topic_name, start_ingest in jobs.items():
            start_ingest(
                streams,
                get_raw_topic(source_dir, topic_name),
                batch_limit=batch_limit,
                name=topic_name,
            )
        streams.wait()
    finally:
        streams.stop()
    return streams.report().drop("late_rows")


def event_type_windows(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate the metric topic by event type and write the finalised 30-second windows."""
    with _create_draining_streams(spark, lake_root) as streams:
        messages_df = _read_topic_backlog(spark, source_dir, METRICS)
        windows_sink = realtime.store_event_type_windows(
            streams, messages_df, METRICS_AS_SENT
        )
    return windows_sink.read()


def minute_activity(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write finalised one-minute activity windows, and return running aggregates for all windows."""
    with _create_draining_streams(spark, lake_root) as streams:
        messages_df = _read_topic_backlog(spark, source_dir, EVENTS)
        realtime.store_minute_activity(streams, messages_df, EVENTS_AS_SENT)
        running_sink = realtime.track_minute_activity(
            streams, messages_df, EVENTS_AS_SENT
        )
    return running_sink.read()


def live_metrics(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write traffic, exact distinct counts and conversion rate per finalised two-minute window."""
    with _create_draining_streams(spark, lake_root) as streams:
        messages_df = _read_topic_backlog(spark, source_dir, EVENTS)
        metrics_sink = realtime.store_live_metrics(streams, messages_df, EVENTS_AS_SENT)
    return metrics_sink.read()


def guarded_live_metrics(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    max_clock_lead: timedelta = MAX_CLOCK_LEAD,
) -> DataFrame:
    """Like `live_metrics`, but quarantine future-dated messages that would close windows early."""
    timing = Timing(EVENT_TIMING.lateness, max_clock_lead)
    with _create_draining_streams(spark, lake_root) as streams:
        metrics_sink = realtime.store_live_metrics(
            streams, _read_topic_backlog(spark, source_dir, EVENTS), timing
        )
    return metrics_sink.read()


def live_estimates(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Like `live_metrics`, but approximate distinct counts so state does not grow per user."""
    with _create_draining_streams(spark, lake_root) as streams:
        messages_df = _read_topic_backlog(spark, source_dir, EVENTS)
        metrics_sink = realtime.store_live_metrics(
            streams, messages_df, EVENTS_AS_SENT, exact=False
        )
    return metrics_sink.read().drop("conversion_rate")


def traffic_and_revenue(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write traffic and revenue per two-minute window from the event and order topics."""
    with _create_draining_streams(spark, lake_root) as streams:
        events_df = _read_topic_backlog(spark, source_dir, EVENTS)
        orders_df = _read_topic_backlog(spark, source_dir, ORDERS)
        windows_sink = realtime.track_traffic_and_revenue(streams, events_df, orders_df)
    return windows_sink.read()


def abandoned_checkouts(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Match each checkout to an order placed within 30 minutes, or record it as abandoned."""
    with _create_draining_streams(spark, lake_root) as streams:
        events_df = _read_topic_backlog(spark, source_dir, EVENTS)
        orders_df = _read_topic_backlog(spark, source_dir, ORDERS)
        outcomes_sink = checkouts.track_checkouts(streams, events_df, orders_df)
    return outcomes_sink.read()


def realtime_suite(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the full real-time application, and return row and message counts for each sink."""
    events_topic = get_raw_topic(source_dir, EVENTS)
    orders_topic = get_raw_topic(source_dir, ORDERS)
    with _create_draining_streams(spark, lake_root) as streams:
        sinks = realtime.start_suite(
            streams, events_topic, orders_topic, None, EVENTS_AS_SENT
        )

    def summarise_sink(sink_name: str, messages_per_row: Column | str) -> DataFrame:
        df = sinks[sink_name].read()
        message_count = total(messages_per_row)
        return aggregate_measures(
            df,
            [],
            sink=lit(sink_name),
            row_count=count("*"),
            message_count=message_count,
        )

    messages_per_row_by_sink = {
        "bronze_events": lit(1),
        "bronze_orders": lit(1),
        "minute_activity": "event_count",
        "live_metrics": "total_events",
    }
    return reduce(
        DataFrame.union,
        (summarise_sink(*item) for item in messages_per_row_by_sink.items()),
    )


def _create_draining_streams(spark: SparkSession, lake_root: str | None) -> Streams:
    return Streams(Lake.at(spark, lake_root), drain=True)


def _read_topic_backlog(
    spark: SparkSession, source_dir: str, topic_name: str
) -> DataFrame:
    """Stream a topic's backlog as a single micro-batch, so that no message is treated as late."""
    return get_raw_topic(source_dir, topic_name).stream(spark)
