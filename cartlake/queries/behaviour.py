"""Queries for user journeys, retention, audience estimates and linked accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import accounts, journeys, retention, sketches
from cartlake.marts.rfm import approximate_rfm_scores
from cartlake.marts.users import attribute_history
from cartlake.operators.events import lean_events, wide_events
from cartlake.queries.defaults import TODAY
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sessions per day that reach view, cart, checkout and purchase in that order."""
    return journeys.compute_ordered_funnel(_events(spark, source_dir, "action"))


def visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize events by 30-minute inactivity gaps, for trackers with unreliable session ids."""
    return journeys.sessionize_by_inactivity(_events(spark, source_dir, "action"))


def abandoned_cart_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products in abandoned carts with their current price and stock, for follow-up."""
    catalog_df = read_raw_table(spark, source_dir, "product_catalog")
    events_df = _events(spark, source_dir, "product_id")
    return journeys.find_abandoned_cart_products(events_df, catalog_df)


def navigation_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score products with PageRank over transitions between consecutive product views."""
    return journeys.compute_product_pagerank(
        wide_events(read_raw_table(spark, source_dir, "user_events"))
    )


def page_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily page-to-page transitions, including session entries and exits."""
    return journeys.compute_page_transitions(_events(spark, source_dir, "page_url"))


def user_history(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's country and membership level."""
    history_df = attribute_history(_events(spark, source_dir, "membership_level"))
    return Lake.at(spark, lake_root).gold("user_attribute_history").replace(history_df)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly active users and buyers for each registration-week cohort."""
    profiles_df = read_raw_table(spark, source_dir, "user_profiles")
    return retention.compute_cohort_retention(
        _events(spark, source_dir, "action"), profiles_df
    )


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact counts of daily, 7-day and 30-day active users, and of new users."""
    return retention.compute_rolling_active_users(_events(spark, source_dir, "user_id"))


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of accounts connected through shared IP addresses."""
    return accounts.find_linked_accounts(_events(spark, source_dir, "ip_address"))


def audience_rollup(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate each period's audience from the stored sketches alone."""
    daily_sketches_df = sketches.daily_audience_sketches(
        _events(spark, source_dir, "user_id")
    )
    stored_sketches_df = (
        Lake.at(spark, lake_root)
        .gold("daily_audience_sketches")
        .replace(daily_sketches_df)
    )
    return sketches.roll_up_audience(stored_sketches_df)


def page_load_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail load times per page and device."""
    return sketches.compute_page_load_percentiles(
        read_raw_table(spark, source_dir, "page_view_events")
    )


def approximate_rfm(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute RFM scores from approximate quartile boundaries, where 4 is the best score."""
    return approximate_rfm_scores(_events(spark, source_dir, "action"), today)


def _events(spark: SparkSession, source_dir: str, last_column: str) -> DataFrame:
    return lean_events(read_raw_table(spark, source_dir, "user_events"), last_column)
