"""Tests that loads shuffle only the necessary rows and stay exact despite Bloom filter false positives."""

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from cartlake.operators import events, sieve
from cartlake.plans import bronze
from cartlake.plans.silver import WIDE, SilverLoad
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    rows_entering,
    to_sorted_tuples,
)

UNIQUE_EVENTS = [event(f"e{n}", "2024-12-01", device=" iPad") for n in range(200)]
EVENT_VERSIONS = [
    event("moved", "2024-12-01"),
    event("moved", "2024-12-02"),
    event("moved", "never"),
]


def test_only_duplicate_ids_are_ranked_and_rebalanced(spark, lake):
    raw_df = make_df(spark, UNIQUE_EVENTS + EVENT_VERSIONS + [event("undated", "soon")])
    load = SilverLoad(
        lake, bronze.overwrite_raw_table(lake.bronze_events, raw_df), WIDE
    )
    with (
        rows_entering(events, "greatest_per_key") as ranked_counts,
        rows_entering(type(raw_df), "hint") as rebalanced_counts,
    ):
        load.store_events()
    assert (ranked_counts, rebalanced_counts) == ([2], [1])
    assert_tables_equal(load.all_events(), events.wide_events(raw_df))


@pytest.mark.parametrize("words", [1, 8])
def test_saturated_bloom_filter_does_not_change_results(
    spark, lake, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    raw_df = make_df(spark, UNIQUE_EVENTS + UNIQUE_EVENTS[:120] + EVENT_VERSIONS)
    assert (
        sieve.build_duplicate_key_bloom_filter(raw_df, xxhash64("event_id")).count()
        == words
    )
    load = SilverLoad(lake, raw_df, WIDE)
    load.store_events()
    assert_tables_equal(load.all_events(), events.wide_events(raw_df))


def test_upsert_keeps_bloom_filter_false_positives(spark, lake, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 1)
    table = lake.silver("visits", ["day"])
    table.replace(spark.range(200).withColumn("day", lit(1)))
    table.upsert(spark.range(20).withColumn("day", lit(2)), ["id"])
    assert to_sorted_tuples(table.read()) == [
        (n, 2 if n < 20 else 1) for n in range(200)
    ]


def test_bronze_write_rebalances_only_sparse_day_partitions(spark, lake):
    event_timestamp = when(col("id") % 1000 == 0, "soon").otherwise("2024-12-01")
    raw_df = spark.range(60_000, numPartitions=4).withColumn(
        "event_timestamp", event_timestamp
    )
    with rows_entering(type(raw_df), "hint") as rebalanced_counts:
        bronze.overwrite_raw_table(lake.bronze_events, raw_df)
    assert rebalanced_counts == [60]
    assert len(list_data_files(lake.bronze_events.path)) == 5
    bronze.append_raw_rows(lake.bronze_events, raw_df)
    assert to_sorted_tuples(lake.bronze_events.read().groupBy("day").count()) == [
        (None, 120),
        (1, 119_880),
    ]
