"""Session summaries and the daily funnel from visit to purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from cartlake.functions.measures import count_action, count_category, aggregate_measures
from cartlake.functions.numbers import divide_amount, exact_mean, exact_sum, percentage
from cartlake.functions.times import MONTH_PARTITION_COLUMNS, calendar_columns

# Maps each funnel rate to its (numerator, denominator) columns. Rates are percentages.
FUNNEL_RATES = {
    "visitor_to_session_rate": ("sessions", "visitors"),
    "session_to_view_rate": ("product_views", "sessions"),
    "view_to_cart_rate": ("cart_adds", "product_views"),
    "cart_abandonment_rate": ("cart_removes", "cart_adds"),
    "cart_to_purchase_rate": ("purchases", "cart_adds"),
    "overall_conversion_rate": ("purchase_sessions", "sessions"),
}


def lean_session_analytics(sessions: DataFrame) -> DataFrame:
    """Compute the session count and average events per session by session start month."""
    return aggregate_measures(
        sessions,
        MONTH_PARTITION_COLUMNS,
        sessions=count("*"),
        avg_events_per_session=avg("total_events"),
    )


def wide_session_analytics(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by day, country and device, with conversion, abandonment and bot rates."""
    funnel_steps = ("page_views", "product_views", "cart_adds", "purchases")
    session_metrics = aggregate_measures(
        sessions,
        ("session_date", "country", "primary_device"),
        total_sessions=count_distinct("session_id"),
        unique_users=count_distinct("user_id"),
        avg_events_per_session=avg("total_events"),
        avg_duration_min=avg("session_duration_min"),
        avg_engagement=avg("engagement_score"),
        **{f"total_{step}": F.sum(step) for step in funnel_steps},
        sessions_with_purchase=count_if("has_purchase"),
        abandoned_carts=count_if("cart_abandoned"),
        bot_sessions=count_if("is_bot_session"),
    )
    # Add 0.01 to the denominator (both sides are scaled by 100) so that a group with no cart adds
    # gets a rate of 0 instead of null.
    smoothed_denominator = col("total_cart_adds") * 100 + 1
    return session_metrics.withColumns(
        {
            "conversion_rate": percentage("sessions_with_purchase", "total_sessions"),
            "cart_abandonment_rate": percentage(
                col("abandoned_carts") * 100, smoothed_denominator
            ),
            "bot_rate": percentage("bot_sessions", "total_sessions"),
            **calendar_columns("session_date", MONTH_PARTITION_COLUMNS),
        }
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute daily funnel step counts and conversion rates. Step order is not enforced.

    `total_revenue` sums prices across all events, not just purchases; for actual revenue, see
    `marts.sales`.
    """
    purchase_session_id = when(col("action") == "purchase", col("session_id"))
    daily_metrics = aggregate_measures(
        events,
        ["event_date"],
        visitors=count_distinct("user_id"),
        sessions=count_distinct("session_id"),
        browsing_events=count_category("browsing"),
        product_views=count_action("product_view"),
        cart_adds=count_action("add_to_cart"),
        cart_removes=count_action("remove_from_cart"),
        purchases=count_action("purchase"),
        purchase_sessions=count_distinct(purchase_session_id),
        total_revenue=exact_sum("price"),
        avg_session_sec=avg("session_duration_sec"),
        weekend_events=count_if("is_weekend"),
    )
    return daily_metrics.withColumns(
        {
            **{
                name: percentage(*count_columns)
                for name, count_columns in FUNNEL_RATES.items()
            },
            "avg_revenue_per_visitor": divide_amount("total_revenue", "visitors"),
            **calendar_columns("event_date", MONTH_PARTITION_COLUMNS),
        }
    )


def funnel_overview(funnel: DataFrame) -> DataFrame:
    """Average the `conversion_funnel` rates into one row. Days are not weighted by traffic."""
    return aggregate_measures(
        funnel,
        [],
        avg_visit_to_session=exact_mean("visitor_to_session_rate"),
        avg_view_to_cart=exact_mean("view_to_cart_rate"),
        avg_cart_to_purchase=exact_mean("cart_to_purchase_rate"),
        avg_conversion=exact_mean("overall_conversion_rate"),
    )
