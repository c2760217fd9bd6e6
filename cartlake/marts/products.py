"""Engagement and conversion metrics per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, count_if, desc, try_divide

from cartlake.functions.measures import count_action, aggregate_measures
from cartlake.functions.numbers import percentage, weighted_sum
from cartlake.functions.times import DAY_PARTITION_COLUMNS
from cartlake.operators.top import top

# The grouping key includes display attributes, so a renamed product has multiple rows.
PRODUCT_DISPLAY_COLUMNS = ("product_id", "product_name", "category")

# Weight of each action count in a product's score.
INTEREST_WEIGHTS = {
    "views": 1,
    "cart_adds": 3,
    "cart_removes": -2,
    "clicks": 0.5,
    "purchases": 5,
}
POPULARITY_WEIGHTS = {
    "views": 1,
    "add_to_cart": 3,
    "purchases": 5,
    "removed_from_cart": -2,
}


def lean_product_analytics(events: DataFrame) -> DataFrame:
    """Compute interactions, unique users and average price per product."""
    return aggregate_measures(
        events.dropna(subset="product_id"),
        PRODUCT_DISPLAY_COLUMNS,
        interactions=F.count("*"),
        unique_users=count_distinct("user_id"),
        avg_price=avg("price"),
    )


def daily_product_audience(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by day, product and user for `lean_product_analytics_from_daily`."""
    return aggregate_measures(
        events.dropna(subset="product_id"),
        (*PRODUCT_DISPLAY_COLUMNS, "user_id", *DAY_PARTITION_COLUMNS),
        interactions=F.count("*"),
        prices=F.count("price"),
        price_sum=F.sum("price"),
    )


def lean_product_analytics_from_daily(daily_audience: DataFrame) -> DataFrame:
    """Compute `lean_product_analytics` from `daily_product_audience` instead of from events."""
    return aggregate_measures(
        daily_audience,
        PRODUCT_DISPLAY_COLUMNS,
        interactions=F.sum("interactions"),
        unique_users=count_distinct("user_id"),
        avg_price=try_divide(F.sum("price_sum"), F.sum("prices")),
    )


def wide_product_analytics(events: DataFrame, stored: bool = False) -> DataFrame:
    """Compute funnel counts, price statistics, rates and an interest score per product.

    Set `stored` when the events are materialized and cheap to rescan. Distinct users and sessions
    are then counted in separate passes, which uses less memory.
    """
    interactions = events.dropna(subset="product_id")
    products = aggregate_measures(
        interactions,
        PRODUCT_DISPLAY_COLUMNS,
        total_interactions=F.count("*"),
        views=count_action("product_view"),
        cart_adds=count_action("add_to_cart"),
        cart_removes=count_action("remove_from_cart"),
        clicks=count_action("click"),
        purchases=count_action("purchase"),
        unique_users_interested=count_distinct("user_id"),
        unique_sessions=count_distinct("session_id"),
        avg_price=avg("price"),
        min_price=F.min("price"),
        max_price=F.max("price"),
        total_price_exposure=F.sum("price"),
        avg_session_duration=avg("session_duration_sec"),
        mobile_views=count_if("is_mobile"),
        weekend_views=count_if("is_weekend"),
    )
    if stored:
        products = _count_distinct_separately(
            products,
            interactions,
            unique_users_interested="user_id",
            unique_sessions="session_id",
        )
    return products.withColumns(
        {
            **_funnel_rates(carted="cart_adds"),
            "cart_abandonment_rate": percentage("cart_removes", "cart_adds"),
            "mobile_view_rate": percentage("mobile_views", "total_interactions"),
            "interest_score": weighted_sum(INTEREST_WEIGHTS),
        }
    )


def batch_product_analytics(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute funnel metrics and popularity per product, left-joining the catalog name and price."""
    products = aggregate_measures(
        events.dropna(subset="product_id"),
        ("product_id", "category"),
        total_interactions=F.count("*"),
        views=count_action("product_view"),
        add_to_cart=count_action("add_to_cart"),
        purchases=count_action("purchase"),
        removed_from_cart=count_action("remove_from_cart"),
        unique_users=count_distinct("user_id"),
        unique_sessions=count_distinct("session_id"),
    ).withColumns(
        {
            **_funnel_rates(carted="add_to_cart"),
            "abandonment_rate": percentage("removed_from_cart", "add_to_cart"),
            "popularity_score": weighted_sum(POPULARITY_WEIGHTS),
        }
    )
    catalog_columns = ("product_name", "price")
    enriched = products.join(
        catalog.select("product_id", *catalog_columns), "product_id", "left"
    )
    return enriched.select(*products.columns, *catalog_columns)


def most_popular(products: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` rows of `batch_product_analytics` by popularity score."""
    projected = products.select(
        *PRODUCT_DISPLAY_COLUMNS, "popularity_score", "view_to_purchase_rate"
    )
    return top(projected, [desc("popularity_score"), "product_id", "category"], count)


def _count_distinct_separately(
    products: DataFrame, events: DataFrame, **id_columns: str
) -> DataFrame:
    """Recompute the named distinct counts from deduplicated (product, id) pairs.

    The original counts are dropped, so Spark prunes them from the plan. In a single aggregation,
    Spark would allocate buffers for all other measures for every distinct id. The results are
    combined with a union because a join would require sorting each side.
    """
    unioned = products.drop(*id_columns)
    for column in id_columns.values():
        distinct_pairs = events.select(*PRODUCT_DISPLAY_COLUMNS, column).distinct()
        unioned = unioned.unionByName(distinct_pairs, allowMissingColumns=True)
    measures = {
        name: F.count(id_columns[name]) if name in id_columns else F.max(name)
        for name in products.drop(*PRODUCT_DISPLAY_COLUMNS).columns
    }
    return aggregate_measures(unioned, PRODUCT_DISPLAY_COLUMNS, **measures)


def _funnel_rates(carted: str) -> dict[str, Column]:
    return {
        "view_to_cart_rate": percentage(carted, "views"),
        "cart_to_purchase_rate": percentage("purchases", carted),
        "view_to_purchase_rate": percentage("purchases", "views"),
    }
