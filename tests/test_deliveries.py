"""Tests that incrementally maintained tables match a full reload after every delivery."""

import re

from cartlake.marts.hourly import EVENT_MONTH_COLUMNS, lean_hourly_metrics
from cartlake.operators import sieve
from cartlake.operators.events import lean_events
from cartlake.operators.sessions import lean_sessions
from cartlake.plans import deliveries, merge
from cartlake.sources.table import STAGED_SUFFIX, Table
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    corrupt_data_files,
    physical_plan,
    rows_entering,
    stopping_at,
    to_sorted_tuples,
    parse_utc,
)

CUTOFFS = [parse_utc("2024-12-01"), parse_utc("2024-12-16")]
RAW_EVENTS = [
    event("quiet", "2024-09-01", "2024-11-01", session_id="quiet"),
    event("moved", "2024-10-31T23:00:00", "2024-11-01", session_id="emptied"),
    event("opener", "2024-11-30T23:50:00", "2024-11-30T23:55"),
    event("moved", "2024-12-02T10:00:00", "2024-12-01", user_id="u2"),
    event("follower", "2024-12-01T00:10:00", "2024-12-02"),
    event("moved", "2024-11-15T10:00:00", "2024-12-16", session_id="outdated"),
    event("opener", "2024-12-01T00:20:00", "2024-12-17"),
    event("follower", "2024-12-01T00:10:00", "2024-12-17"),
    event("straggler", "2024-08-01", "2024-12-17", session_id="old"),
]


def test_incremental_merge_matches_full_reload_after_every_delivery(spark, lake):
    raw_df = make_df(spark, RAW_EVENTS)
    hourly_table = lake.gold("hourly_metrics", EVENT_MONTH_COLUMNS)
    cumulative_df = raw_df.limit(0)
    for delivery_number, delivery_df in deliveries.split_by_ingestion_time(
        raw_df, CUTOFFS
    ):
        cumulative_df = cumulative_df.union(delivery_df)
        expected_df = lean_events(cumulative_df)
        result = deliveries.merge_delivery(
            lake.silver_events, delivery_df, delivery_number
        )
        assert_tables_equal(result.events.select(*expected_df.columns), expected_df)
        sessions_df = deliveries.refresh_sessions(lake.silver_sessions, result)
        assert_tables_equal(sessions_df, lean_sessions(expected_df))
        assert_tables_equal(
            deliveries.refresh_hours(hourly_table, result),
            lean_hourly_metrics(expected_df),
        )
    assert to_sorted_tuples(
        result.events, "event_id", "first_delivery", "winning_delivery"
    ) == [
        ("follower", 2, 3),
        ("moved", 1, 2),
        ("opener", 1, 3),
        ("quiet", 1, 1),
        ("straggler", 3, 3),
    ]


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, lake):
    events_table = lake.silver_events
    unaffected_partition = f"{lake.silver_events.path}/year=2024/month=9/day=1"
    deliveries.merge_delivery(events_table, make_df(spark, RAW_EVENTS[:3]), 1)
    unaffected_files = list_data_files(unaffected_partition)
    first_result = deliveries.merge_delivery(
        events_table, make_df(spark, RAW_EVENTS[3:5]), 2
    )
    expected_events = first_result.events.toArrow()
    expected_changes = first_result.changes.toArrow()
    files_before_rerun = list_data_files(events_table.path)
    rerun_result = deliveries.merge_delivery(
        events_table, make_df(spark, RAW_EVENTS[3:5]), 2
    )
    assert list_data_files(events_table.path) == files_before_rerun
    assert_tables_equal(rerun_result.events, expected_events)
    assert_tables_equal(rerun_result.changes, expected_changes)
    assert ("emptied", False) in to_sorted_tuples(
        expected_changes, "session_id", "is_current"
    )
    assert list_data_files(unaffected_partition) == unaffected_files


def test_merge_ranks_only_conflicting_ids_and_copies_other_rows_without_shuffle(
    spark, lake, monkeypatch
):
    events_table = lake.silver_events
    original_write = Table._write
    staged_plans = []
    events_table.append(
        lean_events(make_df(spark, [event(f"e{n}", "2024-12-01") for n in range(50)]))
    )
    update_df = lean_events(make_df(spark, [event("e7", "2024-12-01T10:00:00")]))
    ranked_df = merge.rank_event_versions(events_table, update_df, ["event_timestamp"])
    assert to_sorted_tuples(ranked_df, "event_id", "is_stored", "wins") == [
        ("e7", 0, 1),
        ("e7", 1, 0),
    ]

    def capture_staged_plan(table, df, mode):
        if STAGED_SUFFIX in table.path:
            staged_plans.append(physical_plan(df))
        original_write(table, df, mode)

    monkeypatch.setattr(Table, "_write", capture_staged_plan)
    merge.merge_events(events_table, update_df, [])
    (plan,) = staged_plans
    assert not re.search("Window|ENSURE_REQUIREMENTS", plan)
    assert events_table.count() == 50


def test_merge_interrupted_before_swap_completes_on_retry(spark, lake):
    events_table = lake.silver_events
    second_delivery_df = make_df(spark, RAW_EVENTS[3:5])
    deliveries.merge_delivery(events_table, make_df(spark, RAW_EVENTS[:3]), 1)
    with stopping_at(
        Table, "_write", lambda table, df, mode: STAGED_SUFFIX in table.path
    ):
        deliveries.merge_delivery(events_table, second_delivery_df, 2)
    result = deliveries.merge_delivery(events_table, second_delivery_df, 2)
    moved_df = result.events.filter("event_id = 'moved'")
    assert to_sorted_tuples(
        moved_df, "month", "first_delivery", "winning_delivery"
    ) == [(12, 1, 2)]
    assert ("emptied", False) in to_sorted_tuples(
        result.changes, "session_id", "is_current"
    )


def test_refresh_sessions_reads_only_partitions_of_affected_sessions(spark, lake):
    initial_rows = [
        event("reset clock", "1970-01-01"),
        event("middle", "2024-10-01"),
        RAW_EVENTS[0],
        RAW_EVENTS[2],
    ]
    first_result = deliveries.merge_delivery(
        lake.silver_events, make_df(spark, initial_rows), 1
    )
    deliveries.refresh_sessions(lake.silver_sessions, first_result)
    second_result = deliveries.merge_delivery(
        lake.silver_events, make_df(spark, [RAW_EVENTS[4]]), 2
    )
    corrupt_data_files(f"{lake.silver_events.path}/year=2024/month=9")
    sessions_df = deliveries.refresh_sessions(lake.silver_sessions, second_result)
    assert to_sorted_tuples(sessions_df, "session_id", "total_events") == [
        ("quiet", 1),
        ("s1", 4),
    ]


def test_append_keeps_first_version_and_is_idempotent(spark, lake):
    first_df = make_df(spark, RAW_EVENTS[:3])
    second_df = make_df(spark, RAW_EVENTS[2:5])
    deliveries.append_pending_loads(lake, [first_df])
    deliveries.append_load(lake.silver_events, second_df, 2)
    files_before_rerun = list_data_files(lake.silver_events.path)
    deliveries.append_pending_loads(lake, [first_df, second_df])
    assert list_data_files(lake.silver_events.path) == files_before_rerun
    assert to_sorted_tuples(
        lake.silver_events.read(), "event_id", "month", "load_no"
    ) == [
        ("follower", 12, 2),
        ("moved", 10, 1),
        ("opener", 11, 1),
        ("quiet", 9, 1),
    ]


def test_merge_skips_ranking_for_new_unique_event_ids(spark, lake):
    first_rows, second_rows = (
        [event(f"{prefix}{n}", "2024-12-01") for n in range(50)] for prefix in "ab"
    )
    with rows_entering(merge, "greatest_per_key") as ranked_row_counts:
        deliveries.merge_delivery(
            lake.silver_events, make_df(spark, first_rows + first_rows[:1]), 1
        )
        second_rows.append(event("a7", "2024-12-02"))
        result = deliveries.merge_delivery(
            lake.silver_events, make_df(spark, second_rows), 2
        )
    assert ranked_row_counts == [2, 1]
    delivery_counts_df = result.events.groupBy(
        "first_delivery", "winning_delivery"
    ).count()
    assert to_sorted_tuples(delivery_counts_df) == [(1, 1, 49), (1, 2, 1), (2, 2, 50)]
    assert result.changes.count() == 52


def test_merge_with_saturated_bloom_filter_matches_full_reload(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    first_rows = [event(f"e{n}", "2024-12-02") for n in range(100)]
    second_rows = [event(f"e{n}", f"2024-12-0{1 + n % 3}") for n in range(80, 180)]
    deliveries.merge_delivery(lake.silver_events, make_df(spark, first_rows), 1)
    result = deliveries.merge_delivery(
        lake.silver_events, make_df(spark, second_rows), 2
    )
    expected_df = lean_events(make_df(spark, first_rows + second_rows))
    assert_tables_equal(result.events.select(*expected_df.columns), expected_df)
