"""Tests that compare each predefined query with an independent SQL implementation."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from cartlake.queries import (
    behaviour,
    behaviour_sql,
    bronze,
    bronze_sql,
    etl,
    etl_sql,
    incremental,
    incremental_sql,
    marts,
    marts_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tests.support import assert_tables_equal, run_sql

SQL_EQUIVALENTS = {
    bronze.format_fidelity: bronze_sql.FORMAT_FIDELITY,
    silver.lean_events: silver_sql.LEAN_EVENTS,
    silver.wide_events: silver_sql.WIDE_EVENTS,
    silver.batch_events: silver_sql.BATCH_EVENTS,
    silver.lean_sessions: silver_sql.LEAN_SESSIONS,
    silver.wide_sessions: silver_sql.WIDE_SESSIONS,
    silver.batch_sessions: silver_sql.BATCH_SESSIONS,
    silver.rejected_events: silver_sql.REJECTED_EVENTS,
    incremental.load_new_days: incremental_sql.NEW_DAYS,
    incremental.load_today: incremental_sql.TODAYS_EVENTS,
    incremental.load_last_hours: incremental_sql.LAST_HOURS_EVENTS,
    incremental.upsert_events: incremental_sql.UPSERTED_EVENTS,
    incremental.merge_sessions: silver_sql.LEAN_SESSIONS,
    incremental.refresh_hourly_metrics: marts_sql.LEAN_HOURLY,
    marts.lean_hourly: marts_sql.LEAN_HOURLY,
    marts.lean_users: marts_sql.LEAN_USERS,
    marts.lean_products: marts_sql.LEAN_PRODUCTS,
    marts.monthly_sessions: marts_sql.MONTHLY_SESSIONS,
    marts.batch_hourly: marts_sql.BATCH_HOURLY,
    marts.batch_products: marts_sql.BATCH_PRODUCTS,
    marts.user_segments: marts_sql.USER_SEGMENTS,
    marts.corrected_user_segments: marts_sql.CORRECTED_USER_SEGMENTS,
    marts.top_products: marts_sql.TOP_PRODUCTS,
    marts.segment_distribution: marts_sql.SEGMENT_DISTRIBUTION,
    marts.wide_hourly: marts_sql.WIDE_HOURLY,
    marts.wide_users: marts_sql.WIDE_USERS,
    marts.user_rfm: marts_sql.USER_RFM,
    marts.corrected_user_rfm: marts_sql.CORRECTED_USER_RFM,
    marts.wide_products: marts_sql.WIDE_PRODUCTS,
    marts.countries: marts_sql.COUNTRIES,
    marts.devices: marts_sql.DEVICES,
    marts.daily_sessions: marts_sql.DAILY_SESSIONS,
    marts.funnel: marts_sql.FUNNEL,
    marts.device_rollup: marts_sql.DEVICE_ROLLUP,
    marts.funnel_overview: marts_sql.FUNNEL_OVERVIEW,
    marts.top_countries: marts_sql.TOP_COUNTRIES,
    etl.lean_from_parquet: etl_sql.LEAN_PARQUET_AUDIT,
    etl.lean_from_json: etl_sql.LEAN_JSON_AUDIT,
    etl.wide: etl_sql.WIDE_AUDIT,
    etl.erase_accounts: etl_sql.ERASURE_AUDIT,
    streams.events_to_bronze: streams_sql.BRONZE_EVENTS,
    streams.orders_to_bronze: streams_sql.BRONZE_ORDERS,
    streams.realtime_suite: streams_sql.SUITE_SINKS,
    streams.event_type_windows: streams_sql.CLOSED_METRIC_WINDOWS,
    streams.minute_activity: streams_sql.MINUTE_ACTIVITY,
    streams.live_metrics: streams_sql.LIVE_METRICS,
    streams.guarded_live_metrics: streams_sql.GUARDED_LIVE_METRICS,
    streams.events_to_silver: streams_sql.SILVER_EVENTS,
    streams.traffic_and_revenue: streams_sql.TRAFFIC_AND_REVENUE,
    streams.abandoned_checkouts: streams_sql.CHECKOUT_OUTCOMES,
    orders.current: orders_sql.LATEST_ORDERS,
    orders.daily_revenue: orders_sql.DAILY_REVENUE,
    orders.product_margins: orders_sql.PRODUCT_MARGINS,
    orders.bought_together: orders_sql.BOUGHT_TOGETHER,
    orders.referrer_attribution: orders_sql.REFERRER_ATTRIBUTION,
    behaviour.ordered_funnel: behaviour_sql.ORDERED_FUNNEL,
    behaviour.visits: behaviour_sql.VISITS,
    behaviour.cohort_retention: behaviour_sql.COHORT_RETENTION,
    behaviour.rolling_active_users: behaviour_sql.ROLLING_ACTIVE_USERS,
    behaviour.abandoned_cart_products: behaviour_sql.ABANDONED_CART_PRODUCTS,
    behaviour.linked_accounts: behaviour_sql.LINKED_ACCOUNTS,
    behaviour.navigation_rank: behaviour_sql.NAVIGATION_RANK,
    behaviour.page_flow: behaviour_sql.PAGE_FLOW,
    behaviour.user_history: behaviour_sql.USER_HISTORY,
    quality.reconcile_layers: quality_sql.LAYER_RECONCILIATION,
    quality.late_arrivals: quality_sql.LATE_ARRIVALS,
    quality.order_problems: quality_sql.ORDER_PROBLEMS,
    quality.reconcile_purchases: quality_sql.PURCHASE_RECONCILIATION,
}
# Also tested on empty input because they collect a count or boundary value to the driver,
# or read back a table that may never have been written.
EMPTY_INPUT_QUERIES = (
    bronze.format_fidelity,
    silver.wide_events,
    incremental.load_today,
    incremental.merge_sessions,
    incremental.refresh_hourly_metrics,
    marts.segment_distribution,
    marts.funnel_overview,
    etl.lean_from_json,
    etl.wide,
    etl.erase_accounts,
    streams.realtime_suite,
    streams.abandoned_checkouts,
    orders.bought_together,
    behaviour.linked_accounts,
    behaviour.navigation_rank,
    behaviour.page_flow,
    behaviour.user_history,
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case, run concurrently because one query leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, tables): pool.submit(
                run_query, query, request.getfixturevalue(tables)
            )
            for query, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, tables",
    [
        *product(SQL_EQUIVALENTS, ["shop"]),
        *product(EMPTY_INPUT_QUERIES, ["empty_shop"]),
    ],
)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_EQUIVALENTS[query])
    assert_tables_equal(results[query, tables].result(), expected)
