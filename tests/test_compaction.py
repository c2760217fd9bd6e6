"""Tests that compaction reduces the file count without changing any rows."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import substring

from cartlake.functions.times import (
    DAY_PARTITION_COLUMNS,
    calendar_columns,
    with_parsed_timestamp,
)
from cartlake.plans import compaction, layout
from cartlake.sources.table import Table
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    to_sorted_tuples,
)

RECENT_DAYS = compaction.get_recent_period(date(2025, 1, 2))
TIMESTAMPS = (None, "2024-12-31T23:59:59", "2025-01-01", "2031-05-05")
NEW_YEAR_PARTITION = "year=2025/month=1/day=1"


@pytest.fixture
def table(spark, lake):
    """Create a table of four partitions, each with two copies of six events across four files."""
    rows = [
        event(f"e{i}", timestamp, price=1.5)
        for i in range(6)
        for timestamp in TIMESTAMPS
    ] * 2
    events_df = with_parsed_timestamp(
        make_df(spark, rows), "event_timestamp", "event_timestamp"
    )
    dated_df = events_df.withColumns(
        calendar_columns("event_timestamp", DAY_PARTITION_COLUMNS)
    )
    repartitioned_df = dated_df.repartitionById(
        4, substring("event_id", 2, 1).cast("int")
    )
    repartitioned_df.write.partitionBy(*DAY_PARTITION_COLUMNS).parquet(
        lake.bronze_events.path
    )
    return lake.bronze_events


def test_compact_to_staging_copies_recent_partitions_without_modifying_source(table):
    files_before = list_data_files(table.path)
    assert compaction.compact_to_staging(table, RECENT_DAYS)
    assert list_data_files(table.path) == files_before
    assert to_sorted_tuples(
        layout.summarise_daily_layout(compaction.get_staging_table(table))
    ) == [
        (date(2025, 1, 1), 12, 6, 18.0, 1),
        (date(2031, 5, 5), 12, 6, 18.0, 1),
    ]


def test_compact_in_place_rewrites_only_recent_partitions(table):
    expected = table.read().toArrow()
    file_counts = layout.count_files_per_partition(table)
    old_partition_files = list_data_files(f"{table.path}/year=2024")
    rewritten_partitions = compaction.compact_in_place(table, RECENT_DAYS)
    assert_tables_equal(table.read(), expected)
    assert list_data_files(f"{table.path}/year=2024") == old_partition_files
    comparison_df = layout.compare_layouts(table, file_counts, rewritten_partitions)
    assert to_sorted_tuples(
        comparison_df, "event_date", "rewritten", "files_before", "files_after"
    ) == [
        (None, False, 4, 4),
        (date(2024, 12, 31), False, 4, 4),
        (date(2025, 1, 1), True, 4, 1),
        (date(2031, 5, 5), True, 4, 1),
    ]
    assert [path.name for path in Path(table.path).parent.iterdir()] == ["events"]


def test_large_partition_file_count_is_capped_at_target_files(table):
    compaction.compact_in_place(table, RECENT_DAYS, target_files=2, file_bytes=1)
    assert len(list_data_files(f"{table.path}/{NEW_YEAR_PARTITION}")) == 2


def test_file_count_depends_only_on_size_without_target_files(table):
    compaction.compact_in_place(table, RECENT_DAYS, target_files=None, file_bytes=1)
    assert (
        len(
            list_data_files(f"{table.path}/year=2025")
            | list_data_files(f"{table.path}/year=2031")
        )
        > 4
    )


def test_data_loss_during_swap_is_detected_and_recovered(table, monkeypatch):
    def swap_in_with_missing_rows(self, staged, schema):
        self._write(staged.read(schema).filter("event_id != 'e1'"), "swap")

    expected = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(Table, "swap_in", swap_in_with_missing_rows)
        compaction.compact_in_place(table, RECENT_DAYS)
    compaction.recover(table)
    assert_tables_equal(table.read(), expected)


def test_full_table_compaction_is_idempotent(table):
    expected = table.read().toArrow()
    for _ in range(2):
        assert len(compaction.compact_full_table(table)) == len(TIMESTAMPS)
    assert_tables_equal(table.read(), expected)
    partition_stats = to_sorted_tuples(
        layout.summarise_partitions(table), "row_count", "distinct_rows", "file_count"
    )
    assert partition_stats == [(12, 6, 1)] * len(TIMESTAMPS)


def test_compaction_is_noop_without_recent_rows(table):
    files_before = list_data_files(Path(table.path).parent)
    future_period = compaction.get_recent_period(date(2040, 1, 1))
    assert not compaction.compact_to_staging(table, future_period)
    assert compaction.compact_in_place(table, future_period) == []
    assert list_data_files(Path(table.path).parent) == files_before


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.filter("event_id != 'e1'"), lambda df: df.replace({"e1": "other"})],
    ids=["lost rows", "changed rows"],
)
def test_mismatched_staged_copy_is_not_swapped_in(table, monkeypatch, damage):
    original_write = Table.write_packed
    files_before = list_data_files(table.path)
    monkeypatch.setattr(
        Table,
        "write_packed",
        lambda self, df, *args: original_write(self, damage(df), *args),
    )
    with pytest.raises(compaction.CompactionError, match=NEW_YEAR_PARTITION):
        compaction.compact_in_place(table, RECENT_DAYS)
    assert list_data_files(table.path) == files_before


def test_interrupted_swap_loses_no_rows(table, monkeypatch):
    def delete_partition_and_interrupt(*_):
        shutil.rmtree(f"{table.path}/{NEW_YEAR_PARTITION}")
        raise KeyboardInterrupt

    expected = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "swap_in", delete_partition_and_interrupt)
        compaction.compact_in_place(table, RECENT_DAYS)
    compaction.compact_in_place(table, RECENT_DAYS)
    assert_tables_equal(table.read(), expected)


def test_rejects_tables_without_timestamp_or_with_file_sink_metadata(
    spark, lake, table
):
    table_without_timestamp = lake.bronze("untimed")
    table_without_timestamp.replace(spark.range(1))
    with pytest.raises(ValueError, match="event_timestamp"):
        compaction.compact_to_staging(table_without_timestamp, RECENT_DAYS)
    Path(table.path, "_spark_metadata").mkdir()
    with pytest.raises(compaction.CompactionError, match="file sink"):
        compaction.compact_in_place(table, RECENT_DAYS)
