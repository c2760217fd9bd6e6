"""Tests that bronze batch loads preserve every raw row unchanged."""

import pytest

from cartlake.plans import bronze
from cartlake.queries import bronze as loads
from cartlake.sources.raw import read_raw_table
from tests.support import (
    assert_tables_equal,
    make_df,
    messages,
    payload,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "load, table",
    [
        (loads.load_products, "product_catalog"),
        (loads.load_users, "user_profiles"),
        (loads.load_orders, "batch_orders"),
    ],
)
def test_load_is_idempotent_and_uses_one_ingestion_timestamp(
    spark, shop, lake, load, table
):
    load(spark, shop, lake.root)
    bronze_df = load(spark, shop, lake.root)
    raw_df = read_raw_table(spark, shop, table)
    assert_tables_equal(bronze_df.select(*raw_df.columns), raw_df)
    assert bronze_df.select("ingestion_timestamp").dropna().distinct().count() == 1


def test_load_event_files_adds_source_file_and_utc_date(lake, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "first.json").write_text(
        payload(None, "2025-01-01T00:30:00+01:00", user_id="")
    )
    (export_dir / "second.json").write_text(
        "\n".join([payload(None, "soon", user_id=None)] * 2)
    )
    bronze_df = bronze.load_event_files(lake.bronze_events, str(export_dir))
    actual = to_sorted_tuples(
        bronze_df, "user_id", "event_timestamp", "year", "month", "day", "source_file"
    )
    assert [(*row[:-1], row[-1].rpartition("/")[2]) for row in actual] == [
        *[(None, "soon", None, None, None, "second.json")] * 2,
        ("", "2025-01-01T00:30:00+01:00", 2024, 12, 31, "first.json"),
    ]


def test_archive_keeps_only_json_objects_and_tolerates_type_mismatches(spark, lake):
    # These corrupt messages are synthetic test data.
    corrupt_values = ["[]", '{"event_id": "c', None]
    values = [payload("a", None, price="n/a"), '{\n"event_id": "b"\n}', *corrupt_values]
    bronze.backfill_archive(lake, make_df(spark, messages(values), "event_messages"))
    archived_df = bronze.read_events(lake, "json")
    assert to_sorted_tuples(archived_df, "event_id", "price") == [
        ("a", None),
        ("b", None),
    ]


def test_read_events_returns_empty_for_missing_table_and_rejects_unknown_format(lake):
    assert all(
        bronze.read_events(lake, name).isEmpty() for name in bronze.BRONZE_FORMATS
    )
    with pytest.raises(ValueError, match="Unknown format"):
        bronze.read_events(lake, "csv")
