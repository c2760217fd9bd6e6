"""Tests that erasure removes all data for deleted accounts and preserves all other data."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from cartlake.operators import sieve
from cartlake.plans import bronze, compaction, etl
from cartlake.plans.erasure import erase_deleted_accounts
from cartlake.plans.periods import FULL_LOAD, Period
from cartlake.plans.silver import WIDE, SilverLoad
from cartlake.session import overridden
from cartlake.sources.table import Table
from cartlake.streaming.cycle import run_cycle
from tests.awkward_rows import order
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    payload,
    rows_entering,
    stopping_at,
    to_sorted_tuples,
)

RETAINED_EVENTS = [
    event("shared id", "2024-12-20", product_id="p1"),
    event("shared id", "2024-12-20", product_id="p1"),
    event("nobody's", "2024-12-21", user_id=None),
    event("undated", "soon"),
]
ERASED_EVENTS = [
    event("shared id", "2024-12-21", user_id="deleted", product_id="p1"),
    event("alone that day", "2024-11-01", user_id="deleted", product_id="p2"),
    event(None, "never", user_id="deleted"),
    event("empty id", "2024-12-20", user_id=""),
]


@pytest.fixture
def profiles(spark):
    return make_df(spark, [{"user_id": "u1"}], "user_profiles")


def test_erasure_completes_after_two_interruptions(spark, lake, profiles):
    orders = [
        order("o1"),
        order("o2") | {"user_id": "deleted", "order_timestamp": None},
    ]
    bronze.overwrite_raw_table(
        lake.bronze_events, make_df(spark, RETAINED_EVENTS + ERASED_EVENTS)
    )
    bronze.overwrite_raw_table(
        lake.bronze_orders, make_df(spark, orders, "order_events"), "order_timestamp"
    )
    etl.run_lean_etl(lake, settings=FULL_LOAD)
    compaction.compact_to_staging(lake.bronze_events, Period())

    with stopping_at(Table, "_write", lambda table, df, mode: mode == "swap"):
        erase_deleted_accounts(lake, profiles)
    with stopping_at(SilverLoad, "all_sessions"):
        erase_deleted_accounts(lake, profiles)
    assert erase_deleted_accounts(lake, profiles)
    assert not erase_deleted_accounts(lake, profiles)

    expected_df = make_df(spark, RETAINED_EVENTS)
    assert_tables_equal(lake.bronze_events.read(expected_df.schema), expected_df)
    assert to_sorted_tuples(lake.bronze_orders.read(), "order_id") == [("o1",)]
    assert to_sorted_tuples(lake.silver_events.read(), "event_id", "user_id") == [
        ("shared id", "u1")
    ]
    assert to_sorted_tuples(lake.gold("product_analytics").read(), "product_id") == [
        ("p1",)
    ]
    assert compaction.get_staging_table(lake.bronze_events).count() == len(
        RETAINED_EVENTS
    )
    for path in list_data_files(lake.root):
        assert "deleted" not in str(
            pq.ParquetFile(Path(lake.root, path)).read().to_pylist()
        ), path


def test_run_cycle_resumes_after_erasure(lake, feed, profiles):
    feed.send(payload("a", "2024-12-01"), payload("b", "2024-12-01", user_id="deleted"))
    run_cycle(lake, feed.topic, date(2025, 1, 1))
    erase_deleted_accounts(lake, profiles)
    feed.send(payload("c", "2024-12-02"))
    run_cycle(lake, feed.topic, date(2025, 1, 2))
    assert to_sorted_tuples(lake.gold("user_activity").read(), "user_id", "events") == [
        ("u1", 2)
    ]


def test_erasure_rejects_wide_edition_lake(spark, lake, profiles):
    SilverLoad(lake, make_df(spark, ERASED_EVENTS), WIDE).store_events()
    with pytest.raises(ValueError, match="another edition"):
        erase_deleted_accounts(lake, profiles)


def test_retained_rows_are_copied_without_shuffle(spark, lake, profiles):
    retained_rows = [event(f"e{n}", "2024-12-21") for n in range(50)]
    bronze.overwrite_raw_table(
        lake.bronze_events, make_df(spark, retained_rows + ERASED_EVENTS)
    )
    with rows_entering(
        type(profiles), "hint", lambda df, *_: "action" in df.columns
    ) as shuffled_row_counts:
        erase_deleted_accounts(lake, profiles)
    assert sum(shuffled_row_counts) == 0
    assert lake.bronze_events.count() == lake.silver_events.count() == 50


def test_bloom_filter_false_positives_are_retained(spark, lake, profiles, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 1)
    deleted_user_rows = [
        event(f"e{n}", "2024-12-21", user_id=f"deleted {n}") for n in range(200)
    ]
    bronze.overwrite_raw_table(
        lake.bronze_events,
        make_df(spark, RETAINED_EVENTS + ERASED_EVENTS + deleted_user_rows),
    )
    erase_deleted_accounts(lake, profiles)
    expected_df = make_df(spark, RETAINED_EVENTS)
    assert_tables_equal(lake.bronze_events.read(expected_df.schema), expected_df)


def test_erasure_searches_bronze_once_and_does_not_scan_silver_before_reload(
    spark, lake, profiles, monkeypatch
):
    bronze.overwrite_raw_table(
        lake.bronze_events, make_df(spark, RETAINED_EVENTS + ERASED_EVENTS)
    )
    etl.run_lean_etl(lake, settings=FULL_LOAD)
    scans = []
    original_write = DataFrameWriter.parquet
    original_collect = type(profiles).collect

    def record_scans(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        scans.extend(re.findall(r"Location: .*?/(bronze|silver)/events\b", plan))

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_scans(writer._df) or original_write(writer, path),
    )
    monkeypatch.setattr(
        type(profiles), "collect", lambda df: record_scans(df) or original_collect(df)
    )
    with (
        overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}),
        stopping_at(SilverLoad, "store_events"),
    ):
        erase_deleted_accounts(lake, profiles)
    # One scan to find deleted accounts, plus one for each branch of the Bloom filter split.
    assert scans == ["bronze"] * 3


def test_erases_account_present_only_in_silver(spark, lake, profiles):
    bronze.overwrite_raw_table(
        lake.bronze_events, make_df(spark, RETAINED_EVENTS + ERASED_EVENTS)
    )
    etl.run_lean_etl(lake, settings=FULL_LOAD)
    bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, RETAINED_EVENTS))
    assert erase_deleted_accounts(lake, profiles)
    assert to_sorted_tuples(lake.silver_events.read(), "event_id", "user_id") == [
        ("shared id", "u1")
    ]


@pytest.mark.parametrize("listed", [[], ["u1", "u1", "", None]])
def test_edge_case_profiles_do_not_duplicate_or_drop_retained_rows(
    spark, lake, monkeypatch, listed
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    deleted_user_rows = [
        event(f"e{n}", "2024-12-21", user_id=f"deleted {n}") for n in range(200)
    ]
    bronze.overwrite_raw_table(
        lake.bronze_events,
        make_df(spark, RETAINED_EVENTS + ERASED_EVENTS + deleted_user_rows),
    )
    profiles_df = make_df(
        spark, [{"user_id": user_id} for user_id in listed], "user_profiles"
    )
    with stopping_at(SilverLoad, "store_events"):
        erase_deleted_accounts(lake, profiles_df)
    expected_df = make_df(
        spark,
        [
            row
            for row in RETAINED_EVENTS + ERASED_EVENTS
            if row["user_id"] in (None, *listed)
        ],
    )
    assert_tables_equal(lake.bronze_events.read(expected_df.schema), expected_df)
