"""Tests that the wide ETL aggregates events in small tasks even with a large maxPartitionBytes."""

import pytest

from cartlake.marts.users import wide_user_activity
from cartlake.operators.events import wide_events
from cartlake.operators.sessions import wide_sessions
from cartlake.plans import bronze, etl
from cartlake.plans.silver import SilverLoad
from cartlake.session import overridden
from cartlake.sources.workspace import PARQUET_OPTIONS
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    stopping_at,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
RAW_EVENTS = [
    event("b", "2024-12-01", browser="later id", product_id="p1"),
    event("a", "2024-12-01", browser=None),
    event("c", "2024-12-02", product_id="p1"),
    event("c", "2024-12-02", product_id="p1"),
    event("d", "2024-12-03", username="", product_id=""),
    event("nobody's", "2024-12-03", user_id=None),
]


def test_sessions_and_marts_are_built_from_one_row_group_per_task(
    spark, lake, monkeypatch
):
    task_counts = []

    def record_task_count(func):
        def wrapper(*args):
            task_counts.append(lake.silver_events.read().rdd.getNumPartitions())
            return func(*args)

        return wrapper

    monkeypatch.setitem(PARQUET_OPTIONS, "parquet.block.size", str(32 << 10))
    monkeypatch.setattr(
        SilverLoad, "store_sessions", record_task_count(SilverLoad.store_sessions)
    )
    monkeypatch.setattr(etl, "publish_all", record_task_count(etl.publish_all))
    bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, RAW_EVENTS))
    with overridden(
        spark, {MAX_PARTITION_BYTES_KEY: "1g", "spark.sql.files.minPartitionNum": "1"}
    ):
        etl.run_wide_etl(lake)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
    assert task_counts == [len(list_data_files(lake.silver_events.path))] * 2 == [3, 3]

    events_df = wide_events(make_df(spark, RAW_EVENTS))
    sessions_df = wide_sessions(events_df)
    users_df = wide_user_activity(events_df)
    assert_tables_equal(lake.silver_sessions.read(sessions_df.schema), sessions_df)
    assert_tables_equal(lake.gold("user_activity").read(users_df.schema), users_df)


@pytest.mark.parametrize(
    ("configured", "used"), [("1m", str(1 << 20)), ("1g", str(16 << 20))]
)
def test_max_partition_bytes_is_capped_and_restored_after_failure(
    spark, lake, configured, used
):
    bronze.overwrite_raw_table(lake.bronze_events, make_df(spark, RAW_EVENTS))
    with overridden(spark, {MAX_PARTITION_BYTES_KEY: configured}):
        with stopping_at(
            SilverLoad,
            "store_sessions",
            lambda _: spark.conf.get(MAX_PARTITION_BYTES_KEY) == used,
        ):
            etl.run_wide_etl(lake)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == configured
