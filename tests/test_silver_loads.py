"""Tests for Silver load modes, progress tracking, and reruns."""

from dataclasses import astuple
from datetime import date

import pytest

from cartlake.plans.periods import INCREMENTAL_LOAD, LoadSettings, Period
from cartlake.plans.silver import LEAN, WIDE, SilverLoad, clean_json_files
from cartlake.queries.incremental import load_new_days
from cartlake.queries.silver import run_statistics
from tests.support import (
    assert_tables_equal,
    event,
    make_df,
    corrupt_data_files,
    payload,
    to_sorted_tuples,
    parse_utc,
    write_tables,
)

NOW = parse_utc("2025-01-02T21:00")
HISTORICAL_EVENTS = [
    event("on the default date", "2024-01-01T23:59:59"),
    event("last year", "2025-01-01T00:30:00+01:00"),
    event("this morning", "2025-01-02"),
    event("an hour ago", "2025-01-02T22:00:00+02:00"),
    event("years ahead", "2030-01-01"),
    event("undated", "soon"),
]


@pytest.mark.parametrize(
    "mode, progress, taken",
    [
        ("incremental", None, slice(1, 5)),
        ("incremental", date(2024, 12, 31), slice(2, 5)),
        ("incremental", date.max, slice(0)),
        ("today", None, slice(2, 4)),
        ("last_hours", None, slice(3, 5)),
        ("full", date(2024, 12, 31), slice(None)),
    ],
)
def test_load_mode_selects_expected_period(spark, mode, progress, taken):
    _, period = LoadSettings(mode, NOW).resolve(progress)
    expected = sorted((row["event_id"],) for row in HISTORICAL_EVENTS[taken])
    assert (
        to_sorted_tuples(period.of(make_df(spark, HISTORICAL_EVENTS)), "event_id")
        == expected
    )


def test_unknown_mode_warns_and_falls_back_to_full_load(caplog):
    assert LoadSettings("weekly").resolve(None) == ("full", Period())
    assert "weekly" in caplog.text


def test_load_without_valid_rows_writes_nothing(spark, lake, tmp_path):
    SilverLoad(
        lake, make_df(spark, [event(None, "2025-01-01")]), WIDE, INCREMENTAL_LOAD
    ).run()
    assert not list(tmp_path.iterdir())


def test_rerun_after_partial_load_is_idempotent(spark, mirrored_lake):
    lake = mirrored_lake
    initial_events = [
        event("a", "2024-12-31T23:59:00"),
        event("b", "2024-12-30", session_id="closed"),
    ]
    SilverLoad(lake, make_df(spark, initial_events), LEAN, INCREMENTAL_LOAD).run()
    bronze_df = make_df(spark, [*initial_events, event("c", "2025-01-01T00:01:00")])
    SilverLoad(lake, bronze_df, LEAN, INCREMENTAL_LOAD).store_events()
    assert lake.progress.read() == date(2024, 12, 31)

    SilverLoad(lake, bronze_df, LEAN, INCREMENTAL_LOAD).run()
    assert lake.progress.read() == date(2025, 1, 1)
    for events_table, sessions_table in zip(
        lake.silver_events.copies(), lake.silver_sessions.copies()
    ):
        assert to_sorted_tuples(events_table.read(), "event_id") == [
            ("a",),
            ("b",),
            ("c",),
        ]
        assert_tables_equal(
            sessions_table.read(), LEAN.sessions(LEAN.events(bronze_df))
        )


def test_continued_sessions_are_updated_without_scanning_older_partitions(spark, lake):
    initial_events = [
        event("old", "2024-06-01", session_id="closed"),
        event("a", "2024-12-30"),
    ]
    SilverLoad(lake, make_df(spark, initial_events), WIDE, INCREMENTAL_LOAD).run()
    load = SilverLoad(
        lake, make_df(spark, [event("b", "2025-01-01")]), WIDE, INCREMENTAL_LOAD
    )
    load.store_events()
    corrupt_data_files(f"{lake.silver_events.path}/year=2024/month=6")
    load.store_sessions()
    assert to_sorted_tuples(load.all_sessions(), "session_id", "total_events") == [
        ("closed", 1),
        ("s1", 2),
    ]


def test_capped_progress_and_lookback_handle_clock_skew_and_late_events(spark, lake):
    settings = LoadSettings("incremental", NOW, lookback_days=2, cap_progress=True)
    SilverLoad(lake, make_df(spark, HISTORICAL_EVENTS), LEAN, settings).run(
        with_sessions=False
    )
    assert lake.progress.read() == date(2025, 1, 1)
    late_events = [event("within reach", "2024-12-31"), event("too old", "2024-12-30")]
    SilverLoad(
        lake, make_df(spark, HISTORICAL_EVENTS + late_events), LEAN, settings
    ).run(with_sessions=False)
    expected = sorted(
        (row["event_id"],) for row in [*HISTORICAL_EVENTS[1:5], late_events[0]]
    )
    assert to_sorted_tuples(lake.silver_events.read(), "event_id") == expected


def test_out_of_range_timestamps_do_not_fail_load(spark, lake):
    boundary_events = [
        event("first", "0001-01-01T00:00:00+01:00"),
        event("last", "9999-12-31T23:59:59-05:00"),
    ]
    SilverLoad(lake, make_df(spark, boundary_events[:1]), LEAN).run()
    load = SilverLoad(
        lake, make_df(spark, boundary_events), LEAN, INCREMENTAL_LOAD
    ).run()
    assert lake.progress.read() == date.max
    assert to_sorted_tuples(load.all_sessions(), "year", "total_events") == [(0, 2)]


def test_today_mode_overwrites_only_current_day(spark, lake):
    SilverLoad(lake, make_df(spark, HISTORICAL_EVENTS[1:3]), WIDE).store_events()
    corrected_df = make_df(spark, [event("this morning", "2025-01-02T09:00:00")])
    SilverLoad(lake, corrected_df, WIDE, LoadSettings("today", NOW)).run(
        with_sessions=False
    )
    actual = to_sorted_tuples(lake.silver_events.read(), "event_id", "event_hour")
    assert actual == [("last year", 23), ("this morning", 9)]


def test_event_corrected_to_today_is_removed_from_old_partition_and_session(
    spark, mirrored_lake
):
    lake = mirrored_lake
    today_settings = LoadSettings("today", NOW)
    unchanged_event = event("stays", "2025-01-01")
    moved_event = event("moved", "2025-01-02", session_id="right")
    stale_events = [
        event("moved", "2025-01-01"),
        event("withdrawn", "2025-01-02", session_id="gone"),
    ]
    SilverLoad(lake, make_df(spark, [unchanged_event, *stale_events]), LEAN).run()
    SilverLoad(lake, make_df(spark, [moved_event]), LEAN, today_settings).store_events()
    SilverLoad(lake, make_df(spark, [moved_event]), LEAN, today_settings).run()
    for events_table, sessions_table in zip(
        lake.silver_events.copies(), lake.silver_sessions.copies()
    ):
        assert to_sorted_tuples(events_table.read(), "event_id", "day") == [
            ("moved", 2),
            ("stays", 1),
        ]
        assert to_sorted_tuples(
            sessions_table.read(), "session_id", "total_events"
        ) == [("right", 1), ("s1", 1)]


def test_incremental_load_returns_new_rows_and_sets_processing_timestamp(
    spark, lake, tmp_path
):
    source = write_tables(tmp_path / "source", user_events=HISTORICAL_EVENTS)
    assert load_new_days(spark, source, lake.root).count() == 4
    assert load_new_days(spark, source, lake.root).isEmpty()
    assert lake.progress.read() == date(2030, 1, 1)
    silver_df = lake.silver_events.read()
    assert (
        silver_df.filter("processing_timestamp > now() - INTERVAL 1 HOUR").count() == 4
    )


def test_statistics_account_for_every_row(spark, tmp_path):
    rows = [
        *HISTORICAL_EVENTS,
        HISTORICAL_EVENTS[1],
        event("renamed", "2025-01-02", username="new"),
    ]
    *counts, duration_seconds = run_statistics(
        spark, write_tables(tmp_path, user_events=rows)
    ).first()
    assert counts == [8, 7, 1, 6, 1, 2, date(2030, 1, 1)]
    assert duration_seconds > 0


def test_statistics_are_zero_for_empty_load(spark, lake):
    statistics = SilverLoad(lake, make_df(spark, []), WIDE).run().report()
    assert astuple(statistics)[:-1] == (0, 0, 0, 0, 0, 0, None)


def test_loosely_typed_json_is_cast_and_cleaned(lake, tmp_path):
    # The corrupt line and the ping message are synthetic test data.
    lines = [
        payload(
            "quoted",
            "2025-01-01",
            price="19.5",
            session_duration_sec="7",
            action=" Click",
        ),
        payload(
            "quoted",
            "2025-01-01",
            price=19.5,
            session_duration_sec=7,
            action="click",
            x=1,
        ),
        payload("wordy", "2025-01-01", price="n/a", session_duration_sec="7.5"),
        payload("ancient", "1970-01-01"),
        '{"test": "ping"}',
        '{"event_id": "cut',
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    cleaned_df = clean_json_files(str(tmp_path / "lines.json"), lake.silver("clean"))
    actual = to_sorted_tuples(
        cleaned_df, "event_id", "action", "price", "session_duration_sec"
    )
    assert actual == [("quoted", "click", 19.5, 7), ("wordy", "page_view", None, None)]
