"""Tests for physical plan properties that result checks on small data would not catch."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, when, xxhash64

from cartlake.marts.conversion import wide_session_analytics
from cartlake.marts.hourly import lean_hourly_metrics
from cartlake.models.recommendations import recommend
from cartlake.operators.baskets import find_frequent_pairs
from cartlake.operators.decoding import decode_events
from cartlake.operators.events import batch_events, lean_events, wide_events
from cartlake.operators.graph import page_rank
from cartlake.operators.ranking import with_percent_ranks
from cartlake.operators.sessions import wide_sessions
from cartlake.plans import bronze
from cartlake.plans.periods import Period
from cartlake.queries import behaviour, marts, orders, quality
from cartlake.session import overridden
from cartlake.sources.raw import read_raw_table, get_raw_topic
from cartlake.streaming import windows
from tests.support import (
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    physical_plan,
)


@pytest.mark.parametrize("build", [lean_events, wide_events, batch_events])
def test_events_are_deduplicated_map_side_before_single_shuffle(spark, shop, build):
    plan = physical_plan(build(read_raw_table(spark, shop, "user_events")))
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert plan.count("RLIKE") == 1


def test_hourly_mart_prunes_unused_columns(spark, shop):
    events_df = lean_events(
        read_raw_table(spark, shop, "user_events"), through="user_id"
    )
    plan = physical_plan(lean_hourly_metrics(events_df))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 6
    assert "IsNotNull(event_id)" in plan


def test_session_mart_eliminates_joins_for_unused_distinct_counts(spark, shop):
    sessions_df = wide_sessions(wide_events(read_raw_table(spark, shop, "user_events")))
    assert "Join" in physical_plan(sessions_df)
    assert "Join" not in physical_plan(wide_session_analytics(sessions_df))


def test_period_filter_prunes_day_partitions(spark, lake):
    bronze_df = bronze.overwrite_raw_table(
        lake.bronze_events, make_df(spark, [event("a", "2024-12-31")])
    )
    plan = physical_plan(Period.after(date(2024, 12, 15)).of(bronze_df))
    assert re.search(r"PartitionFilters: \[.*make_date.*2024-12-16", plan)


def test_message_json_is_parsed_once_despite_downstream_filters(spark, shop):
    events_df = decode_events(get_raw_topic(shop, "event_messages").read(spark))
    assert physical_plan(events_df.dropna()).count("from_json(") == 1


def test_streams_partition_by_salt_before_deduplication(spark, shop):
    messages_df = get_raw_topic(shop, "event_messages").stream(spark)
    activity_df = windows.minute_activity(
        messages_df, windows.DistinctCountMode.RUNNING
    )
    for stream_df in (
        activity_df,
        windows.traffic_and_revenue(messages_df, messages_df),
    ):
        assert re.search(r"hashpartitioning\(.*salt", physical_plan(stream_df))


def test_ordered_funnel_salts_session_join_key(spark, shop):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(behaviour.ordered_funnel(spark, shop))
    assert re.search(r"Left keys.*session_id.*salt", plan)


@pytest.mark.parametrize(
    "query",
    [
        marts.wide_users,
        marts.corrected_user_segments,
        behaviour.ordered_funnel,
        behaviour.visits,
        behaviour.page_flow,
        behaviour.rolling_active_users,
        orders.bought_together,
        orders.referrer_attribution,
        quality.order_problems,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, shop, query):
    plan = physical_plan(query(spark, shop))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InPandas", plan
    )


@pytest.mark.parametrize(
    "query", [marts.segment_distribution, behaviour.linked_accounts]
)
def test_result_is_recomputable_after_cached_blocks_are_lost(spark, shop, query):
    result_df = query(spark, shop)
    expected = result_df.toArrow()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_tables_equal(result_df.select("*"), expected)


def test_write_splits_skewed_partition_and_keeps_small_partition_in_one_file(
    spark, lake
):
    day = when(col("id") % 1000 == 0, 2).otherwise(1)
    df = spark.range(100_000, numPartitions=4).withColumns(
        {"day": day, "id": xxhash64("id")}
    )
    table = lake.bronze("skewed", ["day"])
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.replace(df)
    assert len(list_data_files(f"{table.path}/day=1")) == 4
    assert len(list_data_files(f"{table.path}/day=2")) == 1


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs: disable broadcast joins and partition coalescing, and lower the skew threshold."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with overridden(spark, spark_conf):
        yield


def get_skew_join_keys(df) -> list[str]:
    """Return the left join keys of each join in which AQE split a skewed partition."""
    skew_join_pattern = r"^\(\d+\) \w+Join\(skew=true\).*\nLeft keys \[\d+\]: \[(.*)\]"
    return re.findall(
        skew_join_pattern, re.sub(r"#\d+L?", "", physical_plan(df)), re.MULTILINE
    )


def test_percent_ranks_use_skew_join_for_hot_value_without_broadcast(
    spark, as_if_large
):
    skewed_value = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(100_000, numPartitions=4).select(
        xxhash64("id"), skewed_value.alias("value")
    )
    ranked_df = with_percent_ranks(df, {"share": col("value")})
    assert ranked_df.toArrow().num_rows == 100_000
    assert "skew=true" in physical_plan(ranked_df)


def test_page_rank_uses_skew_join_for_hub_node_in_every_iteration(spark, as_if_large):
    edges_df = spark.range(60_000, numPartitions=4).selectExpr(
        "md5(string(if(id % 3 > 0, 0, id))) AS source",
        "md5(string(id)) AS target",
        "1 AS weight",
    )
    ranks_df = page_rank(edges_df.selectExpr("target AS node"), edges_df, iterations=3)
    assert ranks_df.toArrow()["score"].to_numpy().sum() == pytest.approx(1)
    assert get_skew_join_keys(ranks_df) == ["source, salt"] * 3


def test_recommend_uses_skew_join_for_candidate_list_shared_by_all_users(
    spark, as_if_large
):
    views_df = spark.range(30_000, numPartitions=4).selectExpr(
        "md5(string(id)) AS user_id",
        "string(id % 50) AS product_id",
        "string(id % 50) AS category",
        "'product_view' AS action",
    )
    recommendations_df = recommend(views_df, count=1)
    assert recommendations_df.toArrow().num_rows == 30_000
    assert "shelf" in get_skew_join_keys(recommendations_df)


def test_frequent_pairs_use_skew_join_for_item_in_every_basket(spark, as_if_large):
    baskets_df = spark.range(30_000, numPartitions=4).selectExpr(
        "array('!', md5(string(id))) items"
    )
    pairs_df = find_frequent_pairs(baskets_df, min_baskets=1)
    assert pairs_df.toArrow().num_rows == 30_000
    assert "item_a" in get_skew_join_keys(pairs_df)


def test_partitioned_write_does_not_sort_rows(spark, lake):
    source_sql = "SELECT id, int(id % 2) AS day FROM range(9)"
    table = lake.bronze("days", ["day"])
    table.replace(spark.sql(source_sql))
    table.read().createOrReplaceTempView("days")
    (plan,) = spark.sql(f"EXPLAIN INSERT INTO days {source_sql}").first()
    assert "WriteFiles" in plan
    assert "Sort" not in plan
