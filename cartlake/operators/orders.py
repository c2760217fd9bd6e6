"""Silver orders: the latest state of each order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from cartlake.functions.text import lower_label, place_name
from cartlake.functions.times import with_parsed_timestamp
from cartlake.operators.top import greatest_per_key
from cartlake.schemas import ORDER


def net_amount() -> Column:
    """Return the order total after discount, plus shipping."""
    total = col("total_amount")
    return total - total * col("discount_applied") + col("shipping_cost")


def get_latest_orders(raw_df: DataFrame) -> DataFrame:
    """Return the latest ingested row for each order, breaking ties by the greatest raw values.

    Rows without an order id or a parseable timestamp are dropped first.
    """
    parsed_df = with_parsed_timestamp(raw_df, "order_timestamp", "order_time")
    valid_df = parsed_df.dropna(subset=["order_id", "order_time"])
    latest_df = greatest_per_key(
        valid_df, ["order_id"], ["ingestion_timestamp", *ORDER.names[1:]]
    )
    return latest_df.select(
        "order_id",
        "user_id",
        "session_id",
        col("order_time").alias("order_timestamp"),
        to_date("order_time").alias("order_date"),
        "items_count",
        "total_amount",
        "discount_applied",
        "shipping_cost",
        net_amount().alias("net_amount"),
        lower_label("payment_method").alias("payment_method"),
        lower_label("order_status").alias("order_status"),
        place_name("country").alias("country"),
        "items",
    )


def get_non_cancelled_orders(raw_df: DataFrame) -> DataFrame:
    """Return the latest state of each order, excluding cancelled ones. Null statuses are kept."""
    return get_latest_orders(raw_df).filter(
        ~col("order_status").eqNullSafe("cancelled")
    )
