"""Tests that distinct counts per session, user and product are correct and avoid row expansion."""

import re

import pytest

from cartlake.marts.products import wide_product_analytics
from cartlake.marts.users import wide_user_activity
from cartlake.operators.events import wide_events
from cartlake.operators.sessions import wide_sessions
from cartlake.plans import bronze, etl
from cartlake.session import overridden
from tests.support import (
    assert_tables_equal,
    event,
    make_df,
    physical_plan,
    stopping_at,
    to_sorted_tuples,
)

RAW_EVENTS = [
    event("a", "2024-12-01", username=None, product_id="p1"),
    event("b", "2024-12-02", username=None, product_id="p1", action="click"),
    event("c", "2024-12-02", username=None, product_id="p2", session_id="s2"),
    event("d", "2024-12-02", username=""),
]


def test_distinct_counts_avoid_expand_and_extra_session_shuffle(spark, lake):
    events_df = lake.silver_events.replace(wide_events(make_df(spark, RAW_EVENTS)))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sessions_plan, users_plan = map(
            physical_plan, (wide_sessions(events_df), wide_user_activity(events_df))
        )
    assert "Expand" not in sessions_plan + users_plan
    assert len(re.findall(r"^\(\d+\) Exchange", sessions_plan, re.MULTILINE)) == 2


def test_null_and_empty_usernames_are_counted_separately(spark):
    events_df = wide_events(make_df(spark, RAW_EVENTS))
    session_columns = ("username", "session_id", "unique_actions", "unique_products")
    assert to_sorted_tuples(wide_sessions(events_df), *session_columns) == [
        (None, "s1", 2, 1),
        (None, "s2", 1, 1),
        ("", "s1", 1, 0),
    ]
    user_columns = (
        "username",
        "total_sessions",
        "active_days",
        "unique_products_viewed",
    )
    assert to_sorted_tuples(wide_user_activity(events_df), *user_columns) == [
        (None, 2, 2, 2),
        ("", 1, 1, 0),
    ]


def test_wide_etl_aggregates_product_distinct_ids_separately_from_other_metrics(
    spark, lake
):
    plans = {}

    def capture_product_plan(_, marts, inputs):
        (mart,) = (mart for mart in marts if mart.name == "product_analytics")
        return plans.setdefault("products", physical_plan(mart.build(inputs)))

    bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, RAW_EVENTS))
    with stopping_at(etl, "publish_all", capture_product_plan):
        etl.run_wide_etl(lake)
    assert not re.search("Expand|Join|Sort", plans["products"])
    per_id_aggregates = re.findall(
        r"Keys .*(?:user|session)_id.*\nFunctions.*: (.*)", plans["products"]
    )
    assert set(per_id_aggregates) == {"[]"}


@pytest.mark.parametrize("stored", [False, True])
def test_null_and_empty_product_keys_are_counted_separately(spark, stored):
    rows = [
        ("p1", None, "u1", "s1"),
        ("p1", None, "u1", "s1"),
        ("p1", None, "u2", "s1"),
        ("p1", "", "u1", "s1"),
        ("p1", "", "u1", "s2"),
        ("", None, None, None),
        (None, "toys", "u1", "s1"),
    ]
    keys_df = spark.createDataFrame(
        rows, "product_id string, category string, user_id string, session_id string"
    )
    events_df = (
        wide_events(make_df(spark, RAW_EVENTS[:1]))
        .drop(*keys_df.columns)
        .crossJoin(keys_df)
    )
    count_columns = ("total_interactions", "unique_users_interested", "unique_sessions")
    assert to_sorted_tuples(
        wide_product_analytics(events_df, stored),
        "product_id",
        "category",
        *count_columns
    ) == [
        ("", None, 1, 0, 0),
        ("p1", None, 3, 2, 1),
        ("p1", "", 2, 1, 2),
    ]
    assert wide_product_analytics(events_df.limit(0), stored).isEmpty()
    assert_tables_equal(
        wide_product_analytics(events_df, stored), wide_product_analytics(events_df)
    )
