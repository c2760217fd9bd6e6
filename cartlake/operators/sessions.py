"""Silver sessions: one row per session, for each variant of the Silver events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    rint,
    struct,
    to_date,
    unix_seconds,
)

from cartlake.functions.measures import (
    count_action,
    count_distinct_low_cardinality,
    aggregate_measures,
    aggregate_measures_separately,
)
from cartlake.functions.numbers import ratio, weighted_sum
from cartlake.functions.times import (
    DAY_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    calendar_columns,
)

SESSION_KEY = ("user_id", "session_id")
WIDE_SESSION_KEY = ("user_id", "username", "session_id")

# Weight of each action count in a session's engagement score.
WIDE_ENGAGEMENT_WEIGHTS = {
    "page_views": 1,
    "product_views": 3,
    "cart_adds": 5,
    "cart_removes": -3,
    "clicks": 0.5,
    "searches": 2,
    "purchases": 10,
}
BATCH_ENGAGEMENT_WEIGHTS = {
    "page_views": 1,
    "product_views": 2,
    "add_to_cart_count": 3,
    "purchases_count": 5,
}


def lean_sessions(events: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate each session's start, end, event count and any additional measures.

    Sessions are not split at midnight or on inactivity gaps.
    """
    sessions = aggregate_measures(
        events,
        SESSION_KEY,
        **_session_bounds_aggs(),
        total_events=count("*"),
        **measures,
    )
    return sessions.withColumns(
        calendar_columns("session_start", MONTH_PARTITION_COLUMNS)
    )


def wide_sessions(events: DataFrame) -> DataFrame:
    """Build sessions with action counts, flags, an engagement score and cart abandonment.

    Attributes that may change during a session, such as the device, come from its first event.
    """
    attributes = (
        "country",
        "membership_level",
        "device_type",
        "browser",
        "session_duration_sec",
    )
    first_event = F.min(struct("event_timestamp", "event_id", *attributes))
    sessions = _aggregate_sessions(
        events,
        WIDE_SESSION_KEY,
        country=first_event["country"],
        membership_level=first_event["membership_level"],
        primary_device=first_event["device_type"],
        primary_browser=first_event["browser"],
        **_session_bounds_aggs(),
        session_date=F.min("event_date"),
        total_events=count("*"),
        **_distinct_count_aggs(),
        page_views=count_action("page_view"),
        product_views=count_action("product_view"),
        cart_adds=count_action("add_to_cart"),
        cart_removes=count_action("remove_from_cart"),
        clicks=count_action("click"),
        searches=count_action("search"),
        purchases=count_action("purchase"),
        product_interactions=count_if("has_product"),
        total_price_viewed=F.sum("price"),
        avg_price_viewed=avg("price"),
        session_duration_sec=first_event["session_duration_sec"],
        avg_event_interval_sec=avg("session_duration_sec"),
        is_weekend_session=bool_or("is_weekend"),
        during_business_hours=bool_or("is_business_hours"),
        is_bot_session=bool_or("is_bot"),
        is_mobile_session=bool_or("is_mobile"),
    )
    # Add 0.1 minutes so that a zero-duration session has a finite event rate.
    padded_duration_hundredths = rint(_duration_minutes() * 100) + 10
    return sessions.withColumns(
        {
            "session_duration_min": _duration_minutes(),
            "events_per_minute": ratio(
                col("total_events") * 100, padded_duration_hundredths
            ),
            "engagement_score": weighted_sum(WIDE_ENGAGEMENT_WEIGHTS),
            "has_purchase": col("purchases") > 0,
            "cart_abandoned": (col("cart_adds") > 0) & (col("purchases") == 0),
            **calendar_columns("session_start", MONTH_PARTITION_COLUMNS),
        }
    )


def batch_sessions(events: DataFrame) -> DataFrame:
    """Build sessions from the legacy tracker's export, as input to its customer segmentation."""
    first_event = F.min(struct("event_timestamp", "action", "device_type", "browser"))
    sessions = _aggregate_sessions(
        events,
        SESSION_KEY,
        device=first_event["device_type"],
        browser=first_event["browser"],
        **_session_bounds_aggs(),
        total_events=count("*"),
        **_distinct_count_aggs(),
        page_views=count_action("page_view"),
        product_views=count_action("product_view"),
        add_to_cart_count=count_action("add_to_cart"),
        purchases_count=count_action("purchase"),
        bot_events=count_if("is_bot"),
        session_duration_sec=F.max("session_duration_sec"),
    )
    return sessions.withColumns(
        {
            "session_duration_min": _duration_minutes(),
            "has_purchase": col("purchases_count") > 0,
            "engagement_score": weighted_sum(BATCH_ENGAGEMENT_WEIGHTS),
            "session_date": to_date("session_start"),
            **calendar_columns("session_start", DAY_PARTITION_COLUMNS),
        }
    )


def _aggregate_sessions(
    events: DataFrame, key: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate measures that include first-event attributes and `_distinct_count_aggs`.

    Finding the first event forces a sort-based aggregation, which is fastest with the
    highest-cardinality key first. The distinct counts are aggregated separately and joined back
    without an extra shuffle. Spark eliminates that join if they are unused downstream.
    """
    return aggregate_measures_separately(
        events, key[::-1], _distinct_count_aggs(), **measures
    ).select(*key, *measures)


def _distinct_count_aggs() -> dict[str, Column]:
    return {
        "unique_actions": count_distinct_low_cardinality("action"),
        "unique_products": count_distinct_low_cardinality("product_id"),
    }


def _session_bounds_aggs() -> dict[str, Column]:
    return {
        "session_start": F.min("event_timestamp"),
        "session_end": F.max("event_timestamp"),
    }


def _duration_minutes() -> Column:
    return ratio(unix_seconds("session_end") - unix_seconds("session_start"), lit(60))
