"""Tests for Silver rules on handcrafted rows, and for skew-safe operators against naive implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lag,
    lit,
    ntile,
    nullif,
    percent_rank,
    row_number,
    spark_partition_id,
    when,
)

from cartlake.operators import baskets, events, graph, ranking, sessions, timeline
from cartlake.operators.validation import WIDE_VALIDATION
from cartlake.session import overridden
from cartlake.sources.local import create_small_df
from tests.awkward_rows import EDGE_CASE_TABLES, NOON
from tests.support import (
    assert_tables_equal,
    event,
    make_df,
    to_sorted_tuples,
    parse_utc,
)


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones would."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_deduplication_prefers_latest_event_time_then_load_time_then_greatest_values(
    spark,
):
    raw_rows = [
        event("time", "2024-12-20T12:00:00", loaded="2024-12-20", page_url="won"),
        event("time", "2024-12-20T13:00:00+02:00", loaded="2024-12-25"),
        event("load", NOON, loaded="2024-12-21", page_url="won"),
        event("load", NOON, loaded="2024-12-20", username="z"),
        event("values", NOON, username="a", page_url="won"),
        event("values", NOON, username=None, country="z"),
    ]
    deduplicated = to_sorted_tuples(
        events.lean_events(make_df(spark, raw_rows)), "event_id", "page_url"
    )
    assert deduplicated == [("load", "won"), ("time", "won"), ("values", "won")]


def test_duplicate_with_out_of_range_timestamp_does_not_replace_valid_wide_event(spark):
    raw_df = make_df(spark, [event("e", NOON), event("e", "2031-01-01")])
    assert to_sorted_tuples(events.lean_events(raw_df), "year") == [(2031,)]
    assert to_sorted_tuples(events.wide_events(raw_df), "year") == [(2024,)]


def test_null_duration_defaults_to_zero_without_setting_bot_flag(spark):
    raw_rows = [
        event("a", NOON, session_duration_sec=None),
        event("b", NOON, session_duration_sec=0),
    ]
    wide_df = events.wide_events(make_df(spark, raw_rows))
    actual = to_sorted_tuples(wide_df, "event_id", "session_duration_sec", "is_bot")
    assert actual == [("a", 0, False), ("b", 0, True)]


@pytest.mark.parametrize(
    "build", [events.lean_events, events.wide_events, events.batch_events]
)
def test_events_are_invariant_to_duplicates_and_row_order(spark, draw, build):
    raw_rows = EDGE_CASE_TABLES["user_events"]
    reordered_df = make_df(spark, draw.sample(raw_rows * 2, 2 * len(raw_rows)))
    assert_tables_equal(build(reordered_df), build(make_df(spark, raw_rows)))


def test_pruning_trailing_columns_does_not_change_remaining_columns(spark):
    raw_df = make_df(spark, EDGE_CASE_TABLES["user_events"])
    pruned_df = events.lean_events(raw_df, through="action")
    assert_tables_equal(
        pruned_df, events.lean_events(raw_df).select(*pruned_df.columns)
    )


def test_union_of_accepted_and_rejected_rows_equals_input(spark):
    raw_df = make_df(spark, EDGE_CASE_TABLES["user_events"])
    accepted_df = WIDE_VALIDATION.accepted(raw_df).drop("event_time")
    assert_tables_equal(
        accepted_df.union(WIDE_VALIDATION.rejected(raw_df).drop("reason")), raw_df
    )


def test_session_uses_first_event_attributes_even_if_null(spark):
    raw_rows = [
        event("b", "2024-12-31T23:59:30", country="second", action="add_to_cart"),
        event("a", "2024-12-31T23:59:30", country=None, device="iPhone"),
        event("c", "2025-01-01T00:01:00.9", country="third", action="click"),
    ]
    sessions_df = sessions.wide_sessions(events.wide_events(make_df(spark, raw_rows)))
    columns = (
        "country",
        "primary_device",
        "month",
        "session_duration_min",
        "engagement_score",
    )
    assert to_sorted_tuples(sessions_df, *columns, "cart_abandoned") == [
        (None, "mobile", 12, 1.5, 6.5, True)
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 403])
def test_distributed_ranks_match_unpartitioned_window(spark, many_tasks, draw, count):
    rows = [
        (f"u{index}", draw.choice([None, 0, 0, 0, 1, 2]), round(draw.gauss(0, 9), 1))
        for index in range(count)
    ]
    df = create_small_df(spark, rows, "id string, tied int, spread double")
    measures = {"a": col("tied"), "b": -col("spread")}
    ntiles = {
        name: ntile(4).over(Window.orderBy(measure, "id"))
        for name, measure in measures.items()
    }
    percent_ranks = {
        name: percent_rank().over(Window.orderBy(measure))
        for name, measure in measures.items()
    }
    assert_tables_equal(ranking.with_ntiles(df, measures, "id"), df.withColumns(ntiles))
    assert_tables_equal(
        ranking.with_percent_ranks(df, measures), df.withColumns(percent_ranks)
    )


def test_row_numbers_match_window_when_group_spans_partitions(spark, many_tasks, draw):
    rows = [(draw.choice("aaaabc"), value) for value in draw.sample(range(999), 300)]
    df = create_small_df(spark, rows, "shelf string, value int")
    expected_position = (
        row_number()
        .over(Window.partitionBy("shelf").orderBy(desc("value")))
        .cast("long")
    )
    actual_df = ranking.with_row_numbers(df, "shelf", [desc("value")])
    assert_tables_equal(actual_df, df.withColumn("position", expected_position))


def timestamped_rows(rng, count, keys):
    """Return random (key, timestamp, index) rows with frequent timestamp ties."""
    start = parse_utc("1969-12-31T22:00")
    step = timedelta(seconds=150)
    return [
        (rng.choice(keys), start + step * rng.randrange(99), n) for n in range(count)
    ]


def test_with_lag_matches_window_lag_across_range_partitions(spark, many_tasks, draw):
    df = create_small_df(
        spark,
        timestamped_rows(draw, 300, "aaaaaab"),
        "key string, at timestamp, id int",
    )
    df = df.withColumn("value", nullif(col("id") % 5, lit(0)))
    expected_lag = lag("value").over(Window.partitionBy("key").orderBy("at", "id"))
    actual_df = timeline.with_lag(
        df, "value", "before", key=["key"], time="at", tie_break="id"
    )
    assert_tables_equal(actual_df, df.withColumn("before", expected_lag))


def test_with_lag_spreads_hot_key_with_identical_timestamps_across_partitions(
    spark, many_tasks
):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(30_000).withColumns(
        {"key": skewed_key, "at": lit(parse_utc("2025-01-01"))}
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        lagged_df = timeline.with_lag(
            df, "id", "before", key=["key"], time="at", tie_break="id"
        )
        actual = lagged_df.withColumn("task", spark_partition_id()).toArrow()
    hot_rows_per_task = Counter(
        task for key, task in to_sorted_tuples(actual, "key", "task") if key == -1
    )
    assert len(hot_rows_per_task) >= 4 and max(hot_rows_per_task.values()) < 6000
    expected_lag = lag("id").over(Window.partitionBy("key").orderBy("id"))
    assert_tables_equal(
        actual.drop_columns("task"), df.withColumn("before", expected_lag)
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, many_tasks, draw, forward):
    probes, candidates = (
        timestamped_rows(draw, count, ["a", "a", "b", None]) for count in (200, 60)
    )
    tolerance = timedelta(minutes=15)
    sign = 1 if forward else -1

    def find_nearest(key, probe_ts):
        gaps = [
            ((ts - probe_ts) * sign, n)
            for candidate_key, ts, n in candidates
            if key and key == candidate_key
        ]
        return min(
            (gap for gap in gaps if timedelta(0) <= gap[0] <= tolerance),
            default=(0, None),
        )[1]

    joined_df = timeline.as_of_join(
        create_small_df(spark, probes, "key string, at timestamp, probe int"),
        create_small_df(spark, candidates, "key string, seen timestamp, candidate int"),
        key="key",
        probe_time="at",
        candidate_time="seen",
        within=tolerance,
        forward=forward,
    )
    assert to_sorted_tuples(joined_df, "probe", "candidate") == [
        (n, find_nearest(key, ts)) for key, ts, n in probes
    ]


def test_pair_counts_are_exact_for_small_and_tiled_baskets(spark, draw):
    items = [None, *(f"p{i}" for i in range(40))]
    raw_baskets = [
        draw.choices(items, k=draw.choice([0, 1, 2, 3, 25])) for _ in range(30)
    ]
    raw_baskets += [None, *[["p1", "p2"]] * 50]
    itemsets = [sorted(set(basket) - {None}) for basket in raw_baskets if basket]
    item_counts = Counter(item for basket in itemsets for item in basket)
    pair_counts = Counter(
        pair for basket in itemsets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, pair_count, item_counts[a], item_counts[b], sum(map(bool, itemsets)))
        for (a, b), pair_count in sorted(pair_counts.items())
        if pair_count >= 2
    ]
    actual_df = baskets.find_frequent_pairs(
        create_small_df(spark, zip(raw_baskets), "items array<string>"), tile=4
    )
    count_columns = (f"baskets_{suffix}" for suffix in ("both", "a", "b", "all"))
    assert to_sorted_tuples(actual_df, "item_a", "item_b", *count_columns) == expected


def test_connected_components_handles_long_chains(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(120)]
    star = [(f"s{i}", "hub") for i in range(40)]
    edges = [*chain, *star, *star, ("", "x"), ("me", "me")]
    edges_df = create_small_df(spark, edges, "a string, b string")
    components_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(collect_set("node"))
    )
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in ([("", "x")], star, chain)
    ]
    assert (
        sorted((set(nodes) for _, nodes in components_df.collect()), key=len)
        == expected
    )


@pytest.mark.parametrize("flows_per_salt", [2, 100])
def test_page_rank_matches_reference_power_iteration(
    spark, monkeypatch, flows_per_salt
):
    monkeypatch.setattr(graph, "HUB_FLOWS_PER_SALT", flows_per_salt)
    nodes = ["a", "b", "hub", "dead end", "alone"]
    edges = [("a", "b", 3), ("a", "dead end", 1), ("b", "hub", 1), ("hub", "a", 2)]
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        contributions = Counter()
        for node, score in scores.items():
            out_weights = {
                target: weight for source, target, weight in edges if source == node
            }
            out_weights = out_weights or dict.fromkeys(nodes, 1)
            for target, weight in out_weights.items():
                contributions[target] += score * weight / sum(out_weights.values())
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks_df = graph.page_rank(
        create_small_df(spark, zip(nodes), "node string"),
        create_small_df(spark, edges, "source string, target string, weight long"),
        iterations=6,
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)
