"""Revenue, margin and cross-sell metrics from non-cancelled orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
)

from cartlake.functions.measures import aggregate_measures, total
from cartlake.functions.text import lower_label
from cartlake.functions.times import with_parsed_timestamp
from cartlake.operators.baskets import find_frequent_pairs
from cartlake.operators.timeline import as_of_join

DIRECT = "direct"


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by day, country and payment method."""
    return aggregate_measures(
        orders,
        ("order_date", "country", "payment_method"),
        order_count=count("*"),
        buyers=count_distinct("user_id"),
        unpriced_orders=count_if(isnull("net_amount")),
        gross_amount=total("total_amount"),
        net_revenue=total("net_amount"),
        avg_order_value=avg("net_amount"),
    )


def product_margins(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute units sold, revenue (before discounts and shipping) and margin per product.

    Only line items with a product, a price and a positive quantity are included. The margin is
    null where the catalog has no cost.
    """
    line_items = orders.select("order_id", inline("items"))
    sales = aggregate_measures(
        line_items.dropna(subset=["product_id", "price"]).filter(col("quantity") >= 1),
        ["product_id"],
        order_count=count_distinct("order_id"),
        units=F.sum("quantity"),
        revenue=F.sum(col("price") * col("quantity")),
    )
    total_cost = col("units") * col("cost")
    enriched = sales.join(
        catalog.select("product_id", "category", "cost"), "product_id", "left"
    )
    return enriched.select(
        "product_id",
        "category",
        "order_count",
        "units",
        "revenue",
        total_cost.alias("total_cost"),
        (col("revenue") - total_cost).alias("margin"),
    )


def frequently_bought_together(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in orders, with confidence and lift for the rule a -> b."""
    pairs = find_frequent_pairs(
        orders.select(col("items.product_id").alias("items")), min_baskets
    )
    confidence = col("baskets_both") / col("baskets_a")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets_both",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * col("baskets_all") / col("baskets_b")).alias("lift"),
    )


def last_touch_attribution(
    orders: DataFrame, page_views: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each order to the buyer's last non-direct referrer, defaulting to `direct`."""
    touchpoints = (
        with_parsed_timestamp(page_views, "event_timestamp", "touch_time")
        .select("user_id", "touch_time", lower_label("referrer").alias("referrer"))
        .filter(~col("referrer").isin("", DIRECT))
    )
    attributed = as_of_join(
        orders.select("order_id", "user_id", "order_timestamp", "net_amount"),
        touchpoints.distinct(),
        key="user_id",
        probe_time="order_timestamp",
        candidate_time="touch_time",
        within=lookback,
    )
    output_columns = ("order_id", "user_id", "referrer", "touch_time", "net_amount")
    return attributed.fillna({"referrer": DIRECT}).select(*output_columns)
