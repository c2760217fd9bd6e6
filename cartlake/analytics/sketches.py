"""Approximate distinct counts and percentiles using mergeable, fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
    trunc,
    xxhash64,
)

from cartlake.functions.measures import aggregate_measures
from cartlake.functions.text import lower_label

# 2**14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PAGE_LOAD_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and HyperLogLog sketches of users and sessions for each day."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the IDs first, because the sketch ignores empty strings.
        return hll_sketch_agg(xxhash64(column), SKETCH_BITS)

    return aggregate_measures(
        events,
        ["event_date"],
        events=count("*"),
        users=build_hll_sketch("user_id"),
        sessions=build_hll_sketch("session_id"),
    )


def roll_up_audience(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into event counts and audience estimates by day, week, month and overall."""
    period_starts = {
        "day": col("event_date"),
        "week": trunc("event_date", "week"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return aggregate_measures(
        sketches.select("*", explode(periods).alias("grain", "period_start")),
        ["grain", "period_start"],
        total_events=F.sum("events"),
        unique_users=hll_sketch_estimate(hll_union_agg("users")),
        unique_sessions=hll_sketch_estimate(hll_union_agg("sessions")),
    )


def compute_page_load_percentiles(page_views: DataFrame) -> DataFrame:
    """Compute approximate load time percentiles per page and device, dropping exact duplicates."""
    page = lower_label(substring_index("page_url", "?", 1))
    quantiles = percentile_approx(
        "load_time_ms", list(PAGE_LOAD_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return aggregate_measures(
        page_views.filter(col("load_time_ms") > 0).distinct(),
        [page.alias("page"), lower_label("device").alias("device")],
        views=count("*"),
        **{name: quantiles[index] for index, name in enumerate(PAGE_LOAD_QUANTILES)},
        max_ms=F.max("load_time_ms"),
    )
