"""Streaming queries that write window aggregates to tables and the console.

No data is dropped silently. Running aggregates accept arbitrarily late messages, watermarked
windows log the rows they drop, and messages timestamped too far in the future are quarantined.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    date_trunc,
    expr,
    lit,
    struct,
    to_date,
    unix_micros,
    when,
)

from cartlake.functions.measures import aggregate_measures, total
from cartlake.functions.text import encode_partition_value
from cartlake.operators.decoding import decode_events, decode_metrics
from cartlake.schemas import MESSAGE_SCHEMA
from cartlake.sources.table import Table
from cartlake.sources.topics import Topic
from cartlake.streaming import ingest, sinks, windows
from cartlake.streaming.intake import read_topic
from cartlake.streaming.sinks import OutputTable
from cartlake.streaming.supervisor import Streams
from cartlake.streaming.windows import (
    EVENT_TIMING,
    METRIC_TIMING,
    NO_WATERMARK_TIMING,
    DistinctCountMode,
    Timing,
)

TRIGGER_SECONDS = 30
CONSOLE_TRIGGER_SECONDS = 10
BATCH_LIMIT = 10_000
EARLY_EVENTS = "early_event_messages"
EARLY_METRICS = "early_metric_messages"


def store_event_type_windows(
    streams: Streams,
    messages: DataFrame,
    timing: Timing = METRIC_TIMING,
    show: bool = True,
) -> OutputTable:
    """Append closed 30-second metric windows to Gold, and optionally print window updates.

    The table is partitioned by `event_type`, encoded with `encode_partition_value`, which leaves
    ordinary values unchanged. The original value is stored in `sent_event_type`.
    """
    _quarantine_early_messages(streams, EARLY_METRICS, messages, decode_metrics, timing)
    windows_df = windows.event_type_windows(messages, timing)
    if show:
        streams.start(
            "event_type_console",
            sinks.build_console_writer(windows_df),
            CONSOLE_TRIGGER_SECONDS,
            "update",
        )
    output_df = windows_df.withColumnRenamed(
        "event_type", "sent_event_type"
    ).withColumn("event_type", encode_partition_value(col("sent_event_type")))
    table = streams.lake.gold("event_type_windows", ["event_type"])
    streams.start(
        "event_type_windows", sinks.build_file_writer(output_df, table), TRIGGER_SECONDS
    )
    return OutputTable(
        table, output_df.schema, table.partition_by, {"sent_event_type": "event_type"}
    )


def track_event_type_windows(streams: Streams, messages: DataFrame) -> OutputTable:
    """Upsert 30-second metric windows without a watermark, so late messages are always counted."""
    windows_df = windows.event_type_windows(messages, NO_WATERMARK_TIMING)
    return _start_upsert_stream(
        streams, "event_type_totals", windows_df, ["event_type"]
    )


def store_minute_activity(
    streams: Streams, messages: DataFrame, timing: Timing = EVENT_TIMING
) -> OutputTable:
    """Append closed one-minute activity windows to Silver, with a `processing_time` column."""
    quarantine_early_events(streams, messages, timing)
    activity_df = windows.minute_activity(messages, DistinctCountMode.CLOSED, timing)
    output_df = activity_df.withColumn("processing_time", current_timestamp())
    output_table = _start_append_stream(
        streams, "minute_activity", output_df, streams.lake.silver("minute_activity")
    )
    return replace(output_table, hidden=("processing_time",))


def track_minute_activity(
    streams: Streams, messages: DataFrame, timing: Timing = EVENT_TIMING
) -> OutputTable:
    """Upsert running per-minute activity aggregates. `timing.lateness` is ignored."""
    quarantine_early_events(streams, messages, timing)
    activity_df = _aggregate_running_minutes(messages, timing)
    return _start_upsert_stream(
        streams, "running_minute_activity", activity_df, windows.MINUTE_KEYS
    )


def store_live_metrics(
    streams: Streams,
    messages: DataFrame,
    timing: Timing = EVENT_TIMING,
    exact: bool = True,
) -> OutputTable:
    """Append closed two-minute windows of traffic and conversion metrics to Gold."""
    quarantine_early_events(streams, messages, timing)
    count_mode = DistinctCountMode.CLOSED if exact else DistinctCountMode.APPROXIMATE
    metrics_df = windows.live_metrics(messages, count_mode, timing)
    name = "live_metrics" if exact else "live_metrics_approx"
    return _start_append_stream(streams, name, metrics_df, streams.lake.gold(name))


def track_traffic_and_revenue(
    streams: Streams, event_messages: DataFrame, order_messages: DataFrame
) -> OutputTable:
    """Upsert two-minute windows of traffic and revenue from the event and order topics."""
    windows_df = windows.traffic_and_revenue(event_messages, order_messages)
    return _start_upsert_stream(streams, "traffic_and_revenue", windows_df, [])


def start_suite(
    streams: Streams,
    events_topic: Topic,
    orders_topic: Topic,
    batch_limit: int | None = BATCH_LIMIT,
    timing: Timing = EVENT_TIMING,
) -> dict[str, OutputTable]:
    """Start the real-time application and return its output tables by name.

    Events and orders are written to Bronze, closed one-minute windows to Silver and closed
    two-minute metrics to Gold. Running per-minute aggregates are printed to the console.
    """
    messages = read_windowing_input(streams, events_topic, "event_windows", batch_limit)
    outputs = {
        "bronze_events": ingest.land_events(
            streams, events_topic, TRIGGER_SECONDS, batch_limit
        ),
        "bronze_orders": ingest.land_orders(
            streams, orders_topic, TRIGGER_SECONDS, batch_limit
        ),
        "minute_activity": store_minute_activity(streams, messages, timing),
        "live_metrics": store_live_metrics(streams, messages, timing),
    }
    running_df = _aggregate_running_minutes(messages, timing)
    streams.start(
        "minute_console",
        sinks.build_console_writer(running_df),
        CONSOLE_TRIGGER_SECONDS,
        "update",
    )
    return outputs


def read_windowing_input(
    streams: Streams, topic: Topic, name: str, batch_limit: int | None = BATCH_LIMIT
) -> DataFrame:
    """Read a topic for windowing. In drain mode the backlog is one batch, so no row is late."""
    return read_topic(streams, topic, name, batch_limit, all_at_once=streams.drain)


def quarantine_early_events(
    streams: Streams, messages: DataFrame, timing: Timing = EVENT_TIMING
) -> OutputTable:
    """Quarantine the future-dated event messages that windows exclude, unmodified and only once."""
    return _quarantine_early_messages(
        streams, EARLY_EVENTS, messages, decode_events, timing
    )


def audit_late_events(
    running_df: DataFrame,
    closed_df: DataFrame,
    quarantined_df: DataFrame,
    timing: Timing = EVENT_TIMING,
) -> DataFrame:
    """Reconcile counts per event minute across the running, closed and quarantine tables.

    `late_events` counts events in the running table that the closed table permanently dropped.
    """

    def count_per_window(df: DataFrame, prefix: str) -> DataFrame:
        counts = {
            f"{prefix}_rows": count("*"),
            f"{prefix}_events": total("event_count"),
        }
        return aggregate_measures(df, ["window_start"], **counts)

    event_minute = date_trunc("minute", "event_timestamp").alias("window_start")
    count_dfs = (
        count_per_window(running_df, "running"),
        count_per_window(closed_df, "closed"),
        aggregate_measures(
            quarantined_df, [event_minute], quarantined_events=count("*")
        ),
    )
    joined_df = reduce(
        lambda left, right: left.join(right, "window_start", "full"), count_dfs
    ).fillna(0)
    is_closed = _is_window_closed(running_df, timing)
    late_count = when(
        is_closed, col("running_events") - col("closed_events")
    ).otherwise(0)
    return joined_df.select(
        "window_start",
        is_closed.alias("is_closed"),
        *joined_df.drop("window_start", "quarantined_events").columns,
        late_count.alias("late_events"),
        "quarantined_events",
    )


def _is_window_closed(running_df: DataFrame, timing: Timing) -> Column:
    """Check whether the window at `window_start` has closed. Assumes whole-minute lateness."""
    (max_start_micros,) = running_df.agg(F.max(unix_micros("window_start"))).first()
    close_time = col("window_start") + expr(
        f"INTERVAL 1 MINUTE + INTERVAL {timing.lateness}"
    )
    return (
        lit(False)
        if max_start_micros is None
        else unix_micros(close_time) <= max_start_micros
    )


def _aggregate_running_minutes(messages: DataFrame, timing: Timing) -> DataFrame:
    return windows.minute_activity(
        messages, DistinctCountMode.RUNNING, replace(timing, lateness=None)
    )


def _quarantine_early_messages(
    streams: Streams,
    name: str,
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    timing: Timing,
) -> OutputTable:
    decoded_df = decode(messages.withColumn("sent", struct(*MESSAGE_SCHEMA.names)))
    raw_df = decoded_df.select("sent.*", "event_timestamp")
    table = streams.lake.quarantine(name)
    if timing.max_clock_lead is not None and not streams.has_started(name):
        _start_append_stream(streams, name, raw_df.filter(timing.is_early()), table)
    return OutputTable(table, raw_df.schema)


def _start_append_stream(
    streams: Streams, name: str, df: DataFrame, table: Table
) -> OutputTable:
    streams.start(name, sinks.build_file_writer(df, table), TRIGGER_SECONDS)
    return OutputTable(table, df.schema)


def _start_upsert_stream(
    streams: Streams, name: str, df: DataFrame, keys: Sequence[str]
) -> OutputTable:
    table = streams.lake.gold(name, ["window_date"])
    output_df = df.withColumn("window_date", to_date("window_start"))
    writer = sinks.build_upsert_writer(
        output_df, table, ["window_date", "window_start", *keys]
    )
    streams.start(name, writer, TRIGGER_SECONDS, "update")
    return OutputTable(table, output_df.schema, table.partition_by)
