"""Tests for tables, file formats, topics, job state, and the checkpoint directory."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartlake.schemas import MESSAGE_SCHEMA
from cartlake.session import overridden, configure_session
from cartlake.sources import formats, workspace
from cartlake.sources.local import create_small_df
from cartlake.sources.table import Table
from cartlake.sources.topics import KafkaTopic, from_kafka
from tests.awkward_rows import SPECIAL_CHARS_TEXT
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    parse_naive_utc,
    stopping_at,
    to_sorted_tuples,
    parse_utc,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "key string, value int, day int"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "main"), ("day",))


@pytest.fixture
def mirrored(spark, tmp_path):
    return Table(spark, str(tmp_path / "main"), ("day",), (str(tmp_path / "mirror"),))


def test_missing_table_reads_as_empty(table, rows):
    assert not table.exists()
    assert table.count() == 0
    assert table.read(rows().schema).columns == ["key", "value", "day"]


def test_replace_overwrites_all_existing_rows(mirrored, rows):
    mirrored.replace(rows(("a", 1, 1)))
    mirrored.replace(rows(("b", 2, None)))
    actual = [
        to_sorted_tuples(replica.read(rows().schema)) for replica in mirrored.copies()
    ]
    assert actual == [[("b", 2, None)]] * 2


def test_append_missing_backfills_lagging_mirror(mirrored, rows):
    mirrored.replace(rows(("a", 1, 1)))
    mirrored.copies()[0].append(rows(("b", 2, 2)))
    mirrored.append_missing(rows(("a", 9, 3), ("b", 2, 2)), ["key"])
    assert [to_sorted_tuples(replica.read()) for replica in mirrored.copies()] == [
        [("a", 1, 1), ("b", 2, 2)]
    ] * 2


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(table, rows):
    table.replace(rows(("moved", 1, 1), (None, 1, 2), ("kept", 1, 2), ("far", 1, 9)))
    unaffected_files = list_data_files(f"{table.path}/day=9")
    expected = [(None, 2, 2), ("far", 1, 9), ("kept", 1, 2), ("moved", 2, 3)]
    for _ in range(2):
        table.upsert(rows(("moved", 2, 3), (None, 2, 2)), ["key"])
        assert to_sorted_tuples(table.read()) == expected
    assert list_data_files(f"{table.path}/day=9") == unaffected_files


def test_interrupted_partition_swap_is_recovered_before_next_write(table, rows):
    table.replace(rows(("a", 1, 1), ("bystander", 1, 1), ("b", 1, 2)))
    with stopping_at(Table, "_write", lambda table, df, mode: mode == "swap"):
        table.upsert(rows(("a", 2, 1), ("b", 2, 1)), ["key"])
    shutil.rmtree(table.path)
    table.append(rows(("c", 1, 1)))
    assert to_sorted_tuples(table.read()) == [
        ("a", 2, 1),
        ("b", 2, 1),
        ("bystander", 1, 1),
        ("c", 1, 1),
    ]


def test_upsert_preserves_columns_missing_from_incoming_schema(table, rows):
    table.replace(rows(("a", 1, 1)))
    table.append(rows(("b", 1, 1)).withColumn("note", lit("kept")))
    table.upsert(rows(("a", 2, 1)), ["key"])
    assert to_sorted_tuples(table.read(), "key", "value", "note") == [
        ("a", 2, None),
        ("b", 1, "kept"),
    ]


def test_upsert_into_unpartitioned_table_preserves_unmatched_rows(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path / "flat"))
    table.replace(rows(("a", 1, 1), ("b", 1, 1)))
    table.upsert(rows(("b", 2, 1)), ["key"])
    assert to_sorted_tuples(table.read()) == [("a", 1, 1), ("b", 2, 1)]


def test_write_packed_creates_planned_file_count_per_partition(table, rows):
    df = rows(*((str(value), value, value % 2 or None) for value in range(200)))
    file_counts = {"day=1": 3, "day=__HIVE_DEFAULT_PARTITION__": 2}
    table.write_packed(df, file_counts, F.hash("key"), "replace")
    assert {
        partition: len(list_data_files(f"{table.path}/{partition}"))
        for partition in file_counts
    } == file_counts
    assert_tables_equal(table.read(), df)


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_file_format_round_trip(spark, tmp_path, file_format):
    event_ids = [SPECIAL_CHARS_TEXT, "", None, " ", '""', "null", "#note", "\\"]
    events_df = make_df(
        spark,
        [
            event(event_id, event_id, "2024-12-20T01:02:03.000004", price=1e-7)
            for event_id in event_ids
        ],
    )
    path = str(tmp_path / "copy")
    formats.write_files(events_df, path, file_format)
    assert_tables_equal(
        formats.read_files(spark, path, file_format, events_df.schema), events_df
    )


def test_read_files_rejects_unknown_format_and_missing_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown format"):
        formats.read_files(spark, str(tmp_path), "xml")
    with pytest.raises(ValueError, match="needs a schema"):
        formats.read_files(spark, str(tmp_path), "json")


def test_progress_is_saved_as_single_line_and_can_be_reset(lake):
    progress = lake.progress
    assert (progress.read(), progress.reset()) == (None, False)
    progress.save(date(2024, 12, 15))
    assert Path(progress.path).read_text() == "2024-12-15\n"
    assert (progress.reset(), progress.read()) == (True, None)


def test_corrupt_progress_file_raises_instead_of_reloading_history(lake):
    lake.progress.save(date(2024, 12, 15))
    # The truncated date is synthetic test data.
    Path(lake.progress.path).write_text("2024-1")
    with pytest.raises(ValueError):
        lake.progress.read()


def test_kafka_options_use_latest_offsets_and_rate_limit():
    assert KafkaTopic("broker:9092", "clicks").options(500) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_from_kafka_converts_records_to_message_schema(spark):
    records_df = create_small_df(
        spark,
        [(None, "é".encode(), 2, 7, parse_utc("2025-01-01"))],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    assert from_kafka(records_df).schema == MESSAGE_SCHEMA
    assert to_sorted_tuples(from_kafka(records_df)) == [
        (7, 2, parse_naive_utc("2025-01-01"), None, "é")
    ]


def test_truncate_lineage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert workspace.truncate_lineage(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_snapshot_survives_source_overwrite_and_is_deleted_on_exit(spark, table, rows):
    source_df = table.replace(rows(("a", 1, 1)))
    with workspace.snapshots(spark) as snapshot:
        snapshot_df = snapshot(source_df)
        table.replace(rows(("b", 2, 2)))
        assert to_sorted_tuples(snapshot_df) == [("a", 1, 1)]
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in snapshot_df.inputFiles()
    )


def test_configure_session_forces_utc_and_preserves_other_settings(spark):
    timezone_key = "spark.sql.session.timeZone"
    skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with overridden(spark, {timezone_key: "Asia/Tokyo", skew_join_key: "false"}):
        configure_session(spark)
        assert (spark.conf.get(timezone_key), spark.conf.get(skew_join_key)) == (
            "UTC",
            "false",
        )
    assert spark.conf.get(skew_join_key) == "true"
