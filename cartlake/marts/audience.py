"""Audience metrics by country and device."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, count_if, desc

from cartlake.functions.measures import (
    count_category,
    count_device_types,
    aggregate_measures,
)
from cartlake.functions.numbers import (
    divide_amount,
    exact_mean,
    exact_sum,
    percentage,
    ratio,
)
from cartlake.operators.top import top


def geo_analytics(events: DataFrame) -> DataFrame:
    """Aggregate audience, activity and device mix by country. Checkout starts count as purchases."""
    country_metrics = aggregate_measures(
        events,
        ["country"],
        **_reach_measures(),
        cart_interactions=count_category("cart"),
        browsing=count_category("browsing"),
        product_views=count_if("has_product"),
        total_price_exposure=exact_sum("price"),
        mobile_events=count_if("is_mobile"),
        weekend_events=count_if("is_weekend"),
        avg_session_sec=avg("session_duration_sec"),
        device_diversity=count_device_types(),
        browser_diversity=count_distinct("browser"),
    )
    return country_metrics.withColumns(
        {
            "events_per_user": ratio("total_events", "unique_users"),
            **_event_percentages(
                purchase_rate="purchases",
                mobile_ratio="mobile_events",
                weekend_ratio="weekend_events",
            ),
            "avg_price_exposure_per_user": divide_amount(
                "total_price_exposure", "unique_users"
            ),
        }
    )


def largest_countries(country_metrics: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` rows of `geo_analytics` by unique users."""
    output_columns = (
        "country",
        "unique_users",
        "total_events",
        "purchase_rate",
        "mobile_ratio",
    )
    return top(
        country_metrics.select(*output_columns),
        [desc("unique_users"), "country"],
        count,
    )


def device_analytics(events: DataFrame) -> DataFrame:
    """Aggregate activity by device type and browser. Checkout starts count as purchases."""
    device_metrics = aggregate_measures(
        events,
        ("device_type", "browser"),
        **_reach_measures(),
        product_views=count_if("has_product"),
        weekend_events=count_if("is_weekend"),
        business_hours_events=count_if("is_business_hours"),
        avg_session_duration=avg("session_duration_sec"),
        total_price_exposure=exact_sum("price"),
        unique_countries=count_distinct("country"),
    )
    rates = _event_percentages(
        purchase_rate="purchases",
        product_view_rate="product_views",
        weekend_ratio="weekend_events",
        business_hours_ratio="business_hours_events",
    )
    avg_price = divide_amount("total_price_exposure", "total_events")
    return device_metrics.withColumns({**rates, "avg_price_per_event": avg_price})


def device_rollup(device_metrics: DataFrame) -> DataFrame:
    """Roll up `device_analytics` by device type. Averages are not weighted by browser traffic."""
    return aggregate_measures(
        device_metrics,
        ["device_type"],
        events=F.sum("total_events"),
        avg_purchase_rate=exact_mean("purchase_rate"),
        avg_session_sec=exact_mean("avg_session_duration"),
    )


def _reach_measures() -> dict[str, Column]:
    return {
        "unique_users": count_distinct("user_id"),
        "total_sessions": count_distinct("session_id"),
        "total_events": F.count("*"),
        "purchases": count_category("purchase"),
    }


def _event_percentages(**numerators: str) -> dict[str, Column]:
    return {
        name: percentage(numerator, "total_events")
        for name, numerator in numerators.items()
    }
