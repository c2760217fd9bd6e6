"""Event-time window aggregations over messages, for both streaming and batch DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    window,
    xxhash64,
)

from cartlake.functions.measures import alias_columns, aggregate_measures, total
from cartlake.functions.numbers import percentage
from cartlake.operators.decoding import decode_events, decode_metrics, decode_orders
from cartlake.operators.timeline import to_microseconds
from cartlake.sources.topics import MESSAGE_ID_COLUMNS

DISTINCT_ID_COLUMNS = ("user_id", "session_id")
MINUTE_KEYS = ("action", "device", "country")
# 2**13 HyperLogLog registers: 8 KB at most, with a standard error of 1.2%.
HLL_LG_CONFIG_K = 13
# Duplicates of a row are salted across this many shuffle keys.
NUM_SALT_BUCKETS = 1024
# Spark's initial watermark is the Unix epoch, so an event from a reset clock east of UTC would be
# late even in the first batch. Windows therefore use a `clock` column shifted exactly 2,000 years
# forward. The shift is only visible in the watermarks that Spark reports.
CLOCK_SHIFT = timedelta(days=730_485)


@dataclass(frozen=True)
class Timing:
    """Watermark and clock skew limits for a windowed stream.

    Attributes:
        lateness: Watermark delay relative to the maximum event time. With `None`, windows never
            close and no message is dropped as late.
        max_clock_lead: Exclude messages whose event time exceeds their arrival time by more than
            this. Without it, one clock running years ahead closes every window up to that time.
    """

    lateness: str | None
    max_clock_lead: timedelta | None = None

    def is_early(self) -> Column:
        """Return a non-null flag for messages timestamped too far in the future."""
        if self.max_clock_lead is None:
            return lit(False)
        max_event_time = col("received_at") + self.max_clock_lead
        return coalesce(col("event_timestamp") > max_event_time, lit(False))

    def trusting_clocks(self) -> "Timing":
        """Return a copy without the clock skew limit. Only safe for a single batch."""
        return Timing(self.lateness)

    def apply(self, events: DataFrame) -> DataFrame:
        """Drop events with null or future-dated timestamps and add the watermarked `clock`."""
        event_time = col("event_timestamp")
        events = events.filter(event_time.isNotNull() & ~self.is_early())
        shifted_df = events.withColumn(
            "clock", _shift_timestamp(event_time, CLOCK_SHIFT)
        )
        return (
            shifted_df.withWatermark("clock", self.lateness)
            if self.lateness
            else shifted_df
        )


MAX_CLOCK_LEAD = timedelta(hours=1)
EVENT_TIMING = Timing("5 minutes", MAX_CLOCK_LEAD)
METRIC_TIMING = Timing("1 minute", MAX_CLOCK_LEAD)
NO_WATERMARK_TIMING = Timing(None)


class DistinctCountMode(Enum):
    """How to count distinct users and sessions. No mode collects a window's ids under one key.

    `CLOSED` is exact and for append mode: it aggregates per id, then per window. `RUNNING` is
    exact and for update mode, where Spark allows only one aggregation: it counts each id when it
    is first seen. `APPROXIMATE` keeps a fixed-size HyperLogLog sketch per window, in either mode.
    """

    CLOSED = "closed"
    RUNNING = "running"
    APPROXIMATE = "approximate"


def event_type_windows(
    messages: DataFrame, timing: Timing = METRIC_TIMING
) -> DataFrame:
    """Compute the count, sum and mean of metric values per 30-second window and event type."""
    windows_df = aggregate_measures(
        timing.apply(decode_metrics(messages)),
        [window("clock", "30 seconds"), "event_type"],
        total_events=count("*"),
        total_value=F.sum("value"),
        avg_value=avg("value"),
    )
    return _flatten_window(windows_df)


def minute_activity(
    messages: DataFrame,
    count_mode: DistinctCountMode = DistinctCountMode.CLOSED,
    timing: Timing = EVENT_TIMING,
) -> DataFrame:
    """Aggregate events, users, sessions and purchases by minute and raw action, device, country."""
    events = decode_events(
        messages, *DISTINCT_ID_COLUMNS, *MINUTE_KEYS, "session_duration_sec"
    )
    measures = {
        "event_count": lit(1),
        "seconds": col("session_duration_sec"),
        "timed_events": isnotnull("session_duration_sec"),
        "purchases": col("action") == "purchase",
    }
    windows_df = _aggregate_windows(
        timing.apply(events), "1 minute", MINUTE_KEYS, measures, count_mode
    )
    return _flatten_window(
        windows_df.select(
            "window",
            *MINUTE_KEYS,
            "event_count",
            col("users").alias("unique_users"),
            col("sessions").alias("unique_sessions"),
            try_divide("seconds", "timed_events").alias("avg_session_duration"),
            "purchases",
        )
    )


def live_metrics(
    messages: DataFrame,
    count_mode: DistinctCountMode = DistinctCountMode.CLOSED,
    timing: Timing = EVENT_TIMING,
) -> DataFrame:
    """Compute traffic, active users and sessions, and conversion rate per two-minute window."""
    events = timing.apply(decode_events(messages, *DISTINCT_ID_COLUMNS, "action"))
    measures = {
        "total_events": lit(1),
        "cart_adds": col("action") == "add_to_cart",
        "purchases": col("action") == "purchase",
    }
    return _flatten_window(
        _aggregate_windows(events, "2 minutes", (), measures, count_mode).select(
            "window",
            "total_events",
            col("users").alias("active_users"),
            col("sessions").alias("active_sessions"),
            "cart_adds",
            "purchases",
            percentage("purchases", "sessions").alias("conversion_rate"),
        )
    )


def traffic_and_revenue(
    event_messages: DataFrame, order_messages: DataFrame
) -> DataFrame:
    """Aggregate events, purchases, orders and net revenue per two minutes, without a watermark.

    The two streams are unioned and aggregated once to avoid a stream-stream join. Status updates
    repeat an order's id, timestamp and amount, so deduplication counts the order once.
    """
    traffic = decode_events(event_messages, "action").select(
        "event_timestamp", "action"
    )
    orders = (
        decode_orders(order_messages, "order_id")
        .withColumnRenamed("order_timestamp", "event_timestamp")
        .dropna(subset=["event_timestamp", "order_id"])
        .transform(_deduplicate_stream, ["event_timestamp", "order_id", "net_amount"])
    )
    windows_df = aggregate_measures(
        NO_WATERMARK_TIMING.apply(
            traffic.unionByName(orders, allowMissingColumns=True)
        ),
        [window("clock", "2 minutes")],
        total_events=count_if(isnull("order_id")),
        purchases=count_if(col("action") == "purchase"),
        order_count=count("order_id"),
        net_revenue=total("net_amount"),
    )
    return _flatten_window(windows_df)


def _aggregate_windows(
    events: DataFrame,
    window_duration: str,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    count_mode: DistinctCountMode,
) -> DataFrame:
    """Sum each integer measure and count distinct `users` and `sessions` per window and keys."""
    group_keys = ["window", *keys]
    windowed_df = events.select(
        window("clock", window_duration),
        *keys,
        *DISTINCT_ID_COLUMNS,
        *MESSAGE_ID_COLUMNS,
        *(measure.cast("long").alias(name) for name, measure in measures.items()),
    )
    sums = {name: total(name) for name in measures}
    if count_mode is DistinctCountMode.APPROXIMATE:
        return aggregate_measures(
            windowed_df,
            group_keys,
            **sums,
            users=_estimate_distinct_count("user_id"),
            sessions=_estimate_distinct_count("session_id"),
        )

    exploded_df = windowed_df.select(
        "*", posexplode(array(*DISTINCT_ID_COLUMNS)).alias("role", "id")
    )
    is_user = col("role") == 0
    distinct_keys = [*group_keys, "role", "id"]
    if count_mode is DistinctCountMode.CLOSED:
        user_row_sums = {name: F.sum(when(is_user, col(name))) for name in measures}
        partial_df = exploded_df.groupBy(*distinct_keys).agg(
            *alias_columns(user_row_sums)
        )
    else:
        distinct_ids_df = _deduplicate_stream(exploded_df, distinct_keys)
        partial_df = distinct_ids_df.unionByName(
            windowed_df.select(*group_keys, *measures), allowMissingColumns=True
        )
    return aggregate_measures(
        partial_df,
        group_keys,
        **sums,
        users=count_if(is_user & isnotnull("id")),
        sessions=count_if(~is_user & isnotnull("id")),
    )


def _deduplicate_stream(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the batch where it first occurs.

    Streaming deduplication only runs after the shuffle, so a salted first pass limits hot-key skew.
    """
    salt = pmod(F.hash(*MESSAGE_ID_COLUMNS), lit(NUM_SALT_BUCKETS)).alias("salt")
    return rows.select(*columns, salt).dropDuplicates().drop("salt").dropDuplicates()


def _estimate_distinct_count(column: str) -> Column:
    # Hash the ids first, because the sketch ignores empty strings.
    hashed_id = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed_id, HLL_LG_CONFIG_K))


def _flatten_window(windows_df: DataFrame) -> DataFrame:
    bounds = {
        f"window_{bound}": _shift_timestamp(col("window")[bound], -CLOCK_SHIFT)
        for bound in ("start", "end")
    }
    return windows_df.select(*alias_columns(bounds), *windows_df.drop("window").columns)


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(offset))
