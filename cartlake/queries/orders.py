"""Queries for orders, revenue, margins and attribution."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import MONTH_PARTITION_COLUMNS, calendar_columns
from cartlake.marts import sales
from cartlake.operators.orders import get_latest_orders, get_non_cancelled_orders
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table


def current(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the Silver orders table with the latest state of each order."""
    orders_df = get_latest_orders(read_raw_table(spark, source_dir, "order_events"))
    table = Lake.at(spark, lake_root).silver("orders", MONTH_PARTITION_COLUMNS)
    return table.replace(
        orders_df.withColumns(calendar_columns("order_date", MONTH_PARTITION_COLUMNS))
    ).drop(*MONTH_PARTITION_COLUMNS)


def daily_revenue(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the revenue mart, aggregated by day, country and payment method."""
    revenue_df = sales.daily_revenue(_read_non_cancelled_orders(spark, source_dir))
    return Lake.at(spark, lake_root).gold("daily_revenue").replace(revenue_df)


def product_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute units, revenue and margin per product from order lines and catalog costs."""
    catalog_df = read_raw_table(spark, source_dir, "product_catalog")
    return sales.product_margins(
        _read_non_cancelled_orders(spark, source_dir), catalog_df
    )


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    return sales.frequently_bought_together(
        _read_non_cancelled_orders(spark, source_dir)
    )


def referrer_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last non-direct referrer within a seven-day lookback."""
    page_views_df = read_raw_table(spark, source_dir, "page_view_events")
    return sales.last_touch_attribution(
        _read_non_cancelled_orders(spark, source_dir), page_views_df
    )


def _read_non_cancelled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return get_non_cancelled_orders(read_raw_table(spark, source_dir, "order_events"))
