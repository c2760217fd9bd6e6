"""Hourly traffic metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, count_if

from cartlake.functions.measures import (
    category_counts,
    count_action,
    aggregate_measures,
)
from cartlake.functions.numbers import percentage, ratio
from cartlake.functions.times import DAY_PARTITION_COLUMNS

EVENT_MONTH_COLUMNS = ("event_year", "event_month")
HOUR_KEY = (*EVENT_MONTH_COLUMNS, "event_date", "event_hour")


def lean_hourly_metrics(events: DataFrame) -> DataFrame:
    """Count events, users and sessions per hour."""
    hourly_metrics = aggregate_measures(
        events, HOUR_KEY, total_events=count("*"), **_audience_measures()
    )
    return hourly_metrics.withColumn(
        "avg_events_per_user", ratio("total_events", "unique_users")
    )


def wide_hourly_metrics(events: DataFrame) -> DataFrame:
    """Aggregate audience, activity, price, bot and conversion metrics by hour."""
    hourly_metrics = aggregate_measures(
        events,
        HOUR_KEY,
        **_audience_measures(),
        total_events=count("*"),
        **category_counts(),
        product_interactions=count_if("has_product"),
        total_price_exposure=F.sum("price"),
        avg_price=avg("price"),
        bot_events=count_if("is_bot"),
        weekend_events=count_if("is_weekend"),
        mobile_events=count_if("is_mobile"),
        unique_countries=count_distinct("country"),
        avg_session_duration_sec=avg("session_duration_sec"),
    )
    return hourly_metrics.withColumns(
        {
            "conversion_rate": percentage("purchase_events", "unique_sessions"),
            "bot_percentage": percentage("bot_events", "total_events"),
            "mobile_percentage": percentage("mobile_events", "total_events"),
            "avg_events_per_user": ratio("total_events", "unique_users"),
            "avg_events_per_session": ratio("total_events", "unique_sessions"),
            "product_interaction_rate": percentage(
                "product_interactions", "total_events"
            ),
        }
    )


def batch_hourly_metrics(events: DataFrame) -> DataFrame:
    """Compute hourly conversion and bot rates for the batch export. Conversion may exceed 100%."""
    hourly_metrics = aggregate_measures(
        events,
        (*DAY_PARTITION_COLUMNS, "event_hour"),
        **_audience_measures(),
        total_events=count("*"),
        purchases=count_action("purchase"),
        add_to_cart=count_action("add_to_cart"),
        bot_events=count_if("is_bot"),
        weekend_events=count_if("is_weekend"),
    )
    return hourly_metrics.withColumns(
        {
            "conversion_rate": percentage("purchases", "unique_sessions"),
            "bot_percentage": percentage("bot_events", "total_events"),
            "avg_events_per_user": ratio("total_events", "unique_users"),
        }
    )


def _audience_measures() -> dict[str, Column]:
    return {
        "unique_users": count_distinct("user_id"),
        "unique_sessions": count_distinct("session_id"),
    }
