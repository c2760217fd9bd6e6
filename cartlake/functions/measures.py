"""Building blocks for aggregations."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    ifnull,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate_measures(
    df: DataFrame, keys: Iterable[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by `keys` and compute the measures, in the order given."""
    return df.groupBy(*keys).agg(*alias_columns(measures))


def aggregate_measures_separately(
    df: DataFrame,
    key: Sequence[str],
    separate_names: Collection[str],
    /,
    **measures: Column,
) -> DataFrame:
    """Group by string columns, computing the measures in `separate_names` in a second aggregation.

    The result matches `aggregate_measures`. Joining the two aggregations needs no extra shuffle,
    and the join is pruned if the separate measures are unused.
    """
    # Only a plain equi-join reuses the groupBy partitioning, so encode nulls in the join keys.
    coalesced_keys = {f"_{name}": ifnull(name, lit("")) for name in key}
    join_keys = coalesced_keys | {f"_has_{name}": isnotnull(name) for name in key}
    keyed_df = df.withColumns(join_keys)
    main_measures = {
        name: measure
        for name, measure in measures.items()
        if name not in separate_names
    }
    separate_df = aggregate_measures(
        keyed_df, join_keys, **{name: measures[name] for name in separate_names}
    )
    joined_df = aggregate_measures(keyed_df, join_keys, **main_measures).join(
        separate_df, list(join_keys), "left"
    )
    restored_keys = (
        when(col(f"_has_{name}"), col(f"_{name}")).alias(name) for name in key
    )
    return joined_df.select(*restored_keys, *measures)


def count_action(action: str) -> Column:
    """Count the events in a group that have the given action."""
    return count_if(col("action") == action)


def count_category(category: str) -> Column:
    """Count the events in a group that have the given action category."""
    return count_if(col("action_category") == category)


def category_counts() -> dict[str, Column]:
    """Return a `<category>_events` count aggregate for each category in the activity breakdown."""
    categories = ("browsing", "cart", "purchase", "search", "click")
    return {f"{category}_events": count_category(category) for category in categories}


def count_device_types() -> Column:
    """Count distinct device types. There are only three, so flags avoid a distinct aggregation."""
    flags = (
        bool_or(col("device_type") == device)
        for device in ("mobile", "tablet", "desktop")
    )
    return sum((flag.cast("long") for flag in flags), lit(0))


def count_distinct_low_cardinality(column: str) -> Column:
    """Count the distinct values of a column whose cardinality does not grow with event volume.

    Each task shuffles one set per group instead of one row per value. Use this for actions, dates
    and products. For users and sessions, use `count_distinct`, which can spill to disk.
    """
    return size(collect_set(column)).cast("long")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash. Null flags are included because Spark's hashes skip nulls."""
    columns = list(columns)
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit row fingerprint, for comparing rows without shuffling all their columns."""
    columns = list(columns)
    return struct(row_hash(columns, 1).alias("high"), row_hash(columns, 2).alias("low"))
