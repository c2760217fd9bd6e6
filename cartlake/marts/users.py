"""User activity metrics and attribute history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    struct,
    when,
)

from cartlake.functions.measures import (
    category_counts,
    count_device_types,
    count_distinct_low_cardinality,
    aggregate_measures,
    aggregate_measures_separately,
)
from cartlake.functions.numbers import exact_mean, exact_sum, percentage, ratio
from cartlake.operators.timeline import Running, with_preceding_aggregates

WIDE_USER_KEY = ("user_id", "username", "country", "membership_level")
SCD_TRACKED_COLUMNS = ("country", "membership_level")


def lean_user_activity(sessions: DataFrame) -> DataFrame:
    """Compute session count, event count and activity span per user.

    `active_days` is a date difference, so it is 0 for a user active on a single day.
    """
    user_metrics = aggregate_measures(
        sessions,
        ["user_id"],
        sessions=count("*"),
        events=F.sum("total_events"),
        first_seen=F.min("session_start"),
        last_seen=F.max("session_end"),
    )
    return user_metrics.withColumn("active_days", datediff("last_seen", "first_seen"))


def wide_user_activity(events: DataFrame) -> DataFrame:
    """Compute detailed activity metrics per user.

    A user who changed country or membership level has one row per combination.
    """
    user_metrics = aggregate_measures_separately(
        events,
        WIDE_USER_KEY,
        ["total_sessions"],
        total_sessions=count_distinct("session_id"),
        total_events=count("*"),
        first_activity=F.min("event_timestamp"),
        last_activity=F.max("event_timestamp"),
        active_days=count_distinct_low_cardinality("event_date"),
        **category_counts(),
        product_interactions=count_if("has_product"),
        unique_products_viewed=count_distinct_low_cardinality("product_id"),
        total_price_exposure=exact_sum("price", decimals=2),
        avg_price_viewed=exact_mean("price"),
        max_price_viewed=F.max("price"),
        device_diversity=count_device_types(),
        mobile_events=count_if("is_mobile"),
        avg_session_duration_sec=avg("session_duration_sec"),
        total_session_duration_sec=F.sum("session_duration_sec"),
    )
    return user_metrics.withColumns(
        {
            "active_days_span": datediff("last_activity", "first_activity"),
            "events_per_day": ratio("total_events", "active_days"),
            "mobile_ratio": percentage("mobile_events", "total_events"),
        }
    )


def attribute_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's country and membership level.

    Attributes are forward-filled from their last non-null value; on timestamp ties, the highest
    `event_id` wins. Each version covers `[valid_from, valid_to)`, and `valid_to` is null for the
    current version.
    """
    user_key = ["user_id"]
    time_col = "event_timestamp"
    latest_non_null = {
        name: F.max(when(isnotnull(name), struct(time_col, "event_id", name)))
        for name in SCD_TRACKED_COLUMNS
    }
    snapshots = with_preceding_aggregates(
        aggregate_measures(
            events, [*user_key, time_col], events=count("*"), **latest_non_null
        ),
        user_key,
        [time_col],
        events_before=Running.sum(col("events")),
        **{f"earlier_{name}": Running.max(col(name)) for name in SCD_TRACKED_COLUMNS},
    )
    previous_state = struct(
        *(col(f"earlier_{name}")[name].alias(name) for name in SCD_TRACKED_COLUMNS)
    )
    current_state = struct(
        *(
            coalesce(name, f"earlier_{name}")[name].alias(name)
            for name in SCD_TRACKED_COLUMNS
        )
    )
    version_starts = snapshots.filter(
        (col("events_before") == 0) | (current_state != previous_state)
    )

    # Each version start closes the previous version; a sentinel row per user emits the last one.
    sentinel_rows = aggregate_measures(events, user_key, events_before=count("*"))
    boundaries = version_starts.select(
        *user_key, "events_before", time_col, current_state.alias("state")
    ).unionByName(sentinel_rows, allowMissingColumns=True)
    versions = with_preceding_aggregates(
        boundaries,
        user_key,
        ["events_before"],
        version_no=Running.sum(lit(1)),
        version=Running.max(struct("events_before", time_col, "state")),
    )
    return versions.dropna(subset="version").select(
        *user_key,
        "version_no",
        "version.state.*",
        col("version")[time_col].alias("valid_from"),
        col(time_col).alias("valid_to"),
        (col("events_before") - col("version.events_before")).alias("total_events"),
    )
