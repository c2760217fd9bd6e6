"""Running aggregates, lag and as-of joins that tolerate hot keys, such as a guest account.

A window partitioned by the key alone would sort all of a key's rows in one task. Here rows are
range-partitioned evenly, so even a burst at a single timestamp is spread across tasks. State from
preceding partitions is carried over through a summary with one row per key and partition.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lag,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.functions.measures import alias_columns, aggregate_measures
from cartlake.sources.workspace import truncate_lineage


class Running(NamedTuple):
    """A running aggregate: its input, its aggregate function and how to merge partial results."""

    values: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def max(cls, values: Column) -> "Running":
        """Return a running maximum, which is null if there are no values."""
        return cls(values, F.max, greatest)

    @classmethod
    def min(cls, values: Column) -> "Running":
        """Return a running minimum, which is null if there are no values."""
        return cls(values, F.min, least)

    @classmethod
    def sum(cls, values: Column) -> "Running":
        """Return a running sum, which is 0 if there are no values."""
        return cls(
            values, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `time`."""
    micros = unix_micros(time)
    width_micros = to_microseconds(width)
    return ((micros - pmod(micros, lit(width_micros))) / width_micros).cast("long")


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    /,
    **measures: Running,
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows with the same key.

    Keys must not be null. Rows that tie on `order` go to the same task, so ties should be rare.
    """
    # Range boundaries are sampled, so materialise the partitioning before two passes rely on it.
    repartitioned = df.repartitionByRange(*key, *order)
    materialised = truncate_lineage(
        repartitioned.withColumn("_range", spark_partition_id())
    )
    range_key = [*key, "_range"]

    range_totals = {}
    prior_range_aggs = {}
    local_aggs = {}
    combined_aggs = {}
    for name, (values, aggregate, combine) in measures.items():
        range_totals[name] = aggregate(values)
        prior_range_aggs[f"_far_{name}"] = aggregate(name).over(
            _preceding_rows_window(key, ["_range"])
        )
        local_aggs[f"_near_{name}"] = aggregate(values).over(
            _preceding_rows_window(range_key, order)
        )
        combined_aggs[name] = combine(col(f"_near_{name}"), col(f"_far_{name}"))
    has_prior_range = (
        lag("_range").over(Window.partitionBy(*key).orderBy("_range")).isNotNull()
    )
    carry_over = (
        aggregate_measures(materialised, range_key, **range_totals)
        .select(
            *range_key,
            *alias_columns(prior_range_aggs),
            has_prior_range.alias("_continues"),
        )
        .filter("_continues")
    )
    joined = materialised.withColumns(local_aggs).join(carry_over, range_key, "left")
    return joined.select(*df.columns, *alias_columns(combined_aggs))


def with_lag(
    df: DataFrame,
    value_column: str,
    output_column: str,
    *,
    key: Sequence[str],
    time: str,
    tie_break: str,
) -> DataFrame:
    """Add `lag(value_column) over (partition by key order by time, tie_break)` as `output_column`.

    Keys and timestamps must not be null, and `tie_break` must be unique per key and timestamp.
    """
    latest = Running.max(struct(time, tie_break, col(value_column).alias("_value")))
    with_previous = with_preceding_aggregates(
        df, key, [time, tie_break], _latest=latest
    )
    return with_previous.select(*df.columns, col("_latest._value").alias(output_column))


def as_of_join(
    probes: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    probe_time: str,
    candidate_time: str,
    within: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Left-join each probe row to the nearest candidate with the same key at or before its time.

    With `forward`, match the nearest candidate at or after it. Timestamp ties go to the candidate
    with the smallest values in its other columns. Probes with a null key, or with no candidate in
    the `within` tolerance, get nulls. The two sides are unioned and sorted by time, so
    probe-candidate pairs are never generated.
    """
    payload_columns = [name for name in candidates.columns if name != key]

    def with_sort_keys(df: DataFrame, time: str) -> DataFrame:
        signed_micros = unix_micros(time) * (-1 if forward else 1)
        return df.withColumns(
            {"_clock": signed_micros, "_tie_break": xxhash64(*df.columns)}
        )

    candidate_struct = struct((-col("_clock")).alias("_age"), *payload_columns).alias(
        "_mark"
    )
    valid_candidates = with_sort_keys(
        candidates.dropna(subset=[key, candidate_time]), candidate_time
    )
    unioned = with_sort_keys(probes, probe_time).unionByName(
        valid_candidates.select(key, "_clock", "_tie_break", candidate_struct),
        allowMissingColumns=True,
    )
    is_probe = isnull("_mark")
    order = ["_clock", is_probe, "_tie_break"]
    with_nearest = with_preceding_aggregates(
        unioned, [key], order, _nearest=Running.min(col("_mark"))
    ).filter(is_probe)
    within_tolerance = col("_clock") + col("_nearest._age") <= to_microseconds(within)
    match = when(within_tolerance, col("_nearest"))
    return with_nearest.select(
        *probes.columns, *(match[name].alias(name) for name in payload_columns)
    )


def _preceding_rows_window(
    key: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
