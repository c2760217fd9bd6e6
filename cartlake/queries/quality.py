"""Data quality and reconciliation checks."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import quality
from cartlake.operators.events import batch_events
from cartlake.operators.orders import get_latest_orders
from cartlake.plans.gold import LEAN_MARTS, MartInputs, publish
from cartlake.plans.silver import LEAN, SilverLoad
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table


def reconcile_layers(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write lean Silver and its hourly mart, then reconcile daily counts with the raw events."""
    lake = Lake.at(spark, lake_root)
    raw_df = read_raw_table(spark, source_dir, "user_events")
    load = SilverLoad(lake, raw_df, LEAN)
    load.store_events()
    silver_df = load.all_events()
    hourly_df = publish(lake, LEAN_MARTS["hourly_metrics"], MartInputs(silver_df))
    return quality.layer_reconciliation(raw_df, silver_df, hourly_df)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily ingestion delays and how many events a nightly date-based load would miss."""
    return quality.late_arrivals(read_raw_table(spark, source_dir, "user_events"))


def order_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per inconsistency in an order's header, lines or dimension references."""
    return quality.find_order_inconsistencies(
        get_latest_orders(read_raw_table(spark, source_dir, "order_events")),
        read_raw_table(spark, source_dir, "product_catalog"),
        read_raw_table(spark, source_dir, "user_profiles"),
    )


def reconcile_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile exported orders with tracked purchase events for each session."""
    events_df = batch_events(read_raw_table(spark, source_dir, "session_events"))
    return quality.reconcile_purchases_with_orders(
        events_df, read_raw_table(spark, source_dir, "batch_orders")
    )
