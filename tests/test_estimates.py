"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from bisect import bisect_left
from collections import defaultdict
from datetime import timedelta

import pytest

from cartlake.queries import behaviour, silver_sql, streams, streams_sql
from cartlake.queries.defaults import TODAY
from tests.awkward_rows import EDGE_CASE_TABLES, NOON
from tests.support import (
    event,
    messages,
    payload,
    records,
    run_sql,
    get_sample_dir,
    to_sorted_tuples,
    write_tables,
)

HIGH_CARDINALITY = 12_000


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    """Write sample and edge-case rows, plus too many distinct users for sketches to be exact."""
    visitors = [
        {"user_id": f"u{n}", "session_id": f"s{n // 2}", "load_time_ms": n * n % 9973}
        for n in range(HIGH_CARDINALITY)
    ]
    visitor_events = [
        event(f"crowd-{n}", NOON, **visitor) for n, visitor in enumerate(visitors)
    ]
    extra_rows = {
        "user_events": visitor_events,
        "page_view_events": visitor_events + visitor_events[:50],
        "event_messages": messages(
            (payload("e", NOON, **visitor) for visitor in visitors), 2 * 10**9
        ),
    }
    tables = {name: EDGE_CASE_TABLES[name] + rows for name, rows in extra_rows.items()}
    return write_tables(
        tmp_path_factory.mktemp("crowded"), get_sample_dir("sf0.01"), **tables
    )


def test_audience_rollup_is_within_five_percent_for_every_period(spark, crowded_shop):
    rows_by_period = defaultdict(list)
    for row in records(run_sql(crowded_shop, silver_sql.LEAN_EVENTS)):
        day = row["event_date"]
        period_starts = (
            day,
            day - timedelta(days=day.weekday()),
            day.replace(day=1),
            None,
        )
        for period in zip(("day", "week", "month", "all"), period_starts):
            rows_by_period[period].append(row)
    estimates = to_sorted_tuples(behaviour.audience_rollup(spark, crowded_shop))
    assert len(estimates) == len(rows_by_period)
    for grain, period_start, event_count, *approx_counts in estimates:
        rows = rows_by_period[grain, period_start]
        exact_counts = [
            len({row[column] for row in rows}) for column in ("user_id", "session_id")
        ]
        assert event_count == len(rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_live_distinct_counts_are_within_ten_percent(spark, crowded_shop):
    estimated = streams.live_estimates(spark, crowded_shop).toArrow()
    exact = run_sql(crowded_shop, streams_sql.LIVE_METRICS)
    exact_columns = (
        "window_start",
        "window_end",
        "total_events",
        "cart_adds",
        "purchases",
    )
    assert to_sorted_tuples(estimated, *exact_columns) == to_sorted_tuples(
        exact, *exact_columns
    )
    for column in ("active_users", "active_sessions"):
        actual, expected = (
            dict(to_sorted_tuples(table, "window_start", column))
            for table in (estimated, exact)
        )
        assert actual == pytest.approx(expected, rel=0.1, abs=2)


def test_page_load_percentile_rank_error_is_within_half_a_percent(spark, crowded_shop):
    def normalize(text):
        return None if text is None else text.strip(" ").lower()

    load_times_by_group = defaultdict(list)
    page_views = run_sql(crowded_shop, "SELECT DISTINCT * FROM page_view_events")
    for url, device, load_time in to_sorted_tuples(
        page_views, "page_url", "device", "load_time_ms"
    ):
        if load_time is not None and load_time > 0:
            load_times_by_group[
                normalize(url and url.split("?")[0]), normalize(device)
            ].append(load_time)
    estimates = to_sorted_tuples(behaviour.page_load_percentiles(spark, crowded_shop))
    assert len(estimates) == len(load_times_by_group)
    for page, device, view_count, *percentiles, max_load_time in estimates:
        load_times = sorted(load_times_by_group[page, device])
        assert (view_count, max_load_time) == (len(load_times), load_times[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * view_count)
            max_rank = math.ceil((quantile + 0.005) * view_count)
            assert estimate in load_times[max(min_rank - 1, 0) : max_rank]


def test_approximate_rfm_scores_are_within_one_percent_of_exact_quartiles(
    spark, crowded_shop
):
    rfm_sql = f"""
    SELECT user_id, DATE '{TODAY}' - max(event_date), count(DISTINCT session_id),
        count(*) FILTER (action = 'purchase')
    FROM ({silver_sql.LEAN_EVENTS}) GROUP BY user_id
    """
    users = to_sorted_tuples(behaviour.approximate_rfm(spark, crowded_shop))
    assert [user[:4] for user in users] == to_sorted_tuples(
        run_sql(crowded_shop, rfm_sql)
    )
    for column_index, sign in ((1, -1), (2, 1), (3, 1)):
        sorted_values = sorted(sign * user[column_index] for user in users)
        for value, score in {
            (user[column_index], user[column_index + 3]) for user in users
        }:
            percentile_rank = bisect_left(sorted_values, sign * value) / len(users)
            assert (
                1 + math.floor(4 * (percentile_rank - 0.01))
                <= score
                <= 1 + math.floor(4 * (percentile_rank + 0.01))
            )


@pytest.mark.parametrize(
    "query",
    [
        behaviour.audience_rollup,
        behaviour.page_load_percentiles,
        behaviour.approximate_rfm,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_shop, query):
    assert query(spark, empty_shop).isEmpty()
