"""Tests for the end-to-end ETL jobs across multiple runs."""

from dataclasses import replace
from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from cartlake.plans import bronze, etl
from cartlake.plans.audit import LEAN_DATASETS, audit
from cartlake.plans.gold import LEAN_MARTS, WIDE_MARTS, MartInputs, publish
from cartlake.plans.periods import LoadSettings
from cartlake.plans.silver import LEAN, WIDE, SilverLoad
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.streaming.cycle import run_cycle
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    corrupt_data_files,
    payload,
    stopping_at,
    to_sorted_tuples,
    parse_utc,
)

TODAY = date(2025, 1, 2)
DECEMBER_EVENTS = [
    event("a", "2024-12-31T23:58:00", product_id="p1"),
    event("b", "2024-12-31T23:59:00"),
]
JANUARY_EVENTS = [
    event("c", "2025-01-01T00:01:00"),
    event("d", "2025-01-01T09:00:00", user_id="u2"),
]


def test_lean_marts_cover_full_history_and_rerun_without_new_data_is_noop(spark, lake):
    assert not etl.run_lean_etl(lake)
    for bronze_rows in (DECEMBER_EVENTS, DECEMBER_EVENTS + JANUARY_EVENTS):
        bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, bronze_rows))
        assert etl.run_lean_etl(lake)
    files_before = list_data_files(lake.root)
    assert not etl.run_lean_etl(lake)
    assert list_data_files(lake.root) == files_before
    assert to_sorted_tuples(
        audit(lake, LEAN_DATASETS), "dataset", "row_count", "event_count"
    ) == [
        ("events", 4, 4),
        ("hourly_metrics", 3, 4),
        ("product_analytics", 1, 1),
        ("session_analytics", 2, 4),
        ("sessions", 2, 4),
        ("user_activity", 2, 4),
    ]


def make_mart_inputs(spark, edition, rows) -> MartInputs:
    events_df = spark.createDataFrame(edition.events(make_df(spark, rows)).toArrow())
    return MartInputs(events_df, edition.sessions(events_df), today=TODAY)


def assert_marts_match(
    lake, marts, full_inputs: MartInputs, *increments: MartInputs
) -> None:
    """Assert that each stored mart matches a rebuild from `full_inputs`.

    If `increments` are given, event-based marts must match the union of their per-increment builds instead.
    """

    def assert_mart_matches(mart):
        mart_inputs = (
            increments if increments and not mart.needs_sessions else [full_inputs]
        )
        expected_df = reduce(DataFrame.union, map(mart.build, mart_inputs))
        assert_tables_equal(lake.gold(mart.name).read(expected_df.schema), expected_df)

    run_concurrently(lake.spark, assert_mart_matches, marts.values())


def test_lean_incremental_load_matches_full_load_without_reading_old_partitions(
    spark, lake
):
    initial_rows = [
        event("old", "2024-06-01", session_id="over", product_id="p1", price=3.0),
        *DECEMBER_EVENTS,
    ]
    new_rows = [
        *JANUARY_EVENTS,
        event("e", "2025-01-01T10:00:00", product_id="p1", price=4.0),
    ]
    bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, initial_rows))
    etl.run_lean_etl(lake)
    bronze.overwrite_raw_table(
        lake.bronze_events, make_df(spark, initial_rows + new_rows)
    )
    corrupt_data_files(f"{lake.silver_events.path}/year=2024/month=6")
    etl.run_lean_etl(lake)
    assert_marts_match(
        lake, LEAN_MARTS, make_mart_inputs(spark, LEAN, initial_rows + new_rows)
    )


def test_wide_marts_respect_load_settings_after_crash_and_progress_reset(spark, lake):
    cart = {"action": "add_to_cart"}
    purchase = {"action": "purchase", "product_id": "p1"}
    batch_1 = [
        DECEMBER_EVENTS[0] | cart,
        DECEMBER_EVENTS[1],
        event("ahead", "2030-01-01", session_id="early"),
    ]
    batch_2 = [
        JANUARY_EVENTS[0] | purchase,
        JANUARY_EVENTS[1],
        event("late", "2024-12-31", session_id="late"),
    ]
    settings = LoadSettings(
        now=parse_utc("2025-01-02"), lookback_days=2, cap_progress=True
    )
    bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, batch_1))
    etl.run_wide_etl(lake, settings=settings)
    bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, batch_1 + batch_2))
    with stopping_at(SilverLoad, "save_progress"):
        etl.run_wide_etl(lake, settings=settings)
    etl.run_wide_etl(lake, settings=settings)

    full_inputs, *increments = (
        make_mart_inputs(spark, WIDE, rows)
        for rows in (batch_1 + batch_2, batch_1, batch_2)
    )
    assert_marts_match(lake, WIDE_MARTS, full_inputs, *increments)
    outcomes = to_sorted_tuples(
        lake.gold("session_analytics").read(), "total_purchases", "abandoned_carts"
    )
    assert outcomes == [(0, 0), (0, 0), (1, 0)]
    assert to_sorted_tuples(lake.gold("geo_analytics").read(), "increment_no") == [
        (1,),
        (2,),
    ]

    lake.progress.reset()
    etl.run_wide_etl(lake, settings=replace(settings, replace=True))
    assert_marts_match(lake, WIDE_MARTS, full_inputs)


def test_publishing_wide_mart_adds_generated_at_and_prints_preview(spark, lake, capsys):
    publish(
        lake,
        WIDE_MARTS["product_analytics"],
        make_mart_inputs(spark, WIDE, DECEMBER_EVENTS),
    )
    assert "interest_score" in capsys.readouterr().out
    mart_df = lake.gold("product_analytics").read()
    assert mart_df.filter("generated_at > now() - INTERVAL 1 HOUR").count() == 1


def test_interrupted_cycle_is_retried_and_cycle_without_new_data_is_noop(lake, feed):
    feed.send(payload("a", "2025-01-01", user_id="u9"), payload("b", "2025-01-01"))
    assert run_cycle(lake, feed.topic, TODAY)
    feed.send(
        payload("a", "2025-01-01", user_id="u2"), payload("ancient", "1970-01-01")
    )
    with stopping_at(etl, "publish_lean"):
        run_cycle(lake, feed.topic, TODAY)
    assert run_cycle(lake, feed.topic, TODAY)
    gold_files = list_data_files(f"{lake.root}/gold")
    assert not run_cycle(lake, feed.topic, TODAY)
    assert list_data_files(f"{lake.root}/gold") == gold_files
    assert lake.bronze_events.count() == 4
    assert to_sorted_tuples(lake.gold("user_activity").read(), "user_id", "events") == [
        ("u1", 2),
        ("u9", 1),
    ]


def test_rebuild_gold_falls_back_to_mirror_and_skips_session_mart_without_sessions(
    spark, mirrored_lake, caplog
):
    with pytest.raises(FileNotFoundError):
        etl.rebuild_gold(mirrored_lake, LEAN_MARTS, TODAY)
    mirror = Lake(spark, mirrored_lake.roots[1])
    SilverLoad(mirror, make_df(spark, DECEMBER_EVENTS), LEAN).store_events()
    root, marts = etl.rebuild_gold(mirrored_lake, LEAN_MARTS, TODAY)
    assert root == mirror.root
    assert list(marts) == ["hourly_metrics", "user_activity", "product_analytics"]
    assert "skipping the session_analytics mart" in caplog.text


def test_batch_etl_validates_stages_and_audits_missing_datasets_as_zero_rows(lake):
    with pytest.raises(ValueError, match="Unknown stages"):
        etl.run_batch_etl(lake, None, TODAY, ["platinum"])
    with pytest.raises(ValueError, match="needs exported events"):
        etl.run_batch_etl(lake, None, TODAY)
    assert (
        to_sorted_tuples(etl.run_batch_etl(lake, None, TODAY, stages=[]), "row_count")
        == [(0,)] * 8
    )
