"""Exact global ranking without the single-task bottleneck of an unpartitioned window.

Rows are range-partitioned, numbered within each partition and offset by the total size of the
preceding partitions. Multiple measures are unpivoted and ranked in one pass. The input is read
more than once, so truncate its lineage first if it is expensive to compute.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from cartlake.sources.workspace import truncate_lineage


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], tie_break: str, num_tiles: int = 4
) -> DataFrame:
    """Add `ntile(num_tiles) over (order by measure, tie_break)` under the name of each measure.

    `tie_break` must be unique. It is part of the range partitioning key, so a skewed value is
    spread over many tasks. Only the tile boundary rows are collected to the driver.
    """
    unpivoted = df.select(_unpivot_measures(measures.values()), tie_break)
    numbered, total_weight = _with_cumulative_weight(
        unpivoted, ["measure", "value", tie_break], lit(1)
    )
    row_count = total_weight // len(measures)
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_starts = [
        tile * tile_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, row_count))
    ]
    boundary_rows = numbered.filter(
        (col("before") - _measure_offset(row_count)).isin(tile_starts)
    ).collect()

    def assign_tile(index: int, measure: Column) -> Column:
        sort_key = _sort_key(measure, col(tie_break))
        boundary_flags = (
            (sort_key >= _sort_key(lit(row["value"]), lit(row[tie_break]))).cast("int")
            for row in boundary_rows
            if row["measure"] == index
        )
        return sum(boundary_flags, lit(1))

    return df.withColumns(
        {
            name: assign_tile(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )


def with_percent_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add `percent_rank() over (order by measure)` under the name of each measure.

    Only distinct values are sorted, each weighted by its row count. Spark picks the strategy for
    joining the ranks back: a broadcast join at low cardinality, or skew splitting otherwise.
    """
    histogram = (
        df.select(_unpivot_measures(measures.values()))
        .groupBy("measure", "value")
        .count()
    )
    numbered, total_weight = _with_cumulative_weight(
        histogram, ["measure", "value"], col("count")
    )
    row_count = total_weight // len(measures)
    percent_rank = (col("before") - _measure_offset(row_count)) / max(row_count - 1, 1)
    ranks = truncate_lineage(
        numbered.select("measure", "value", percent_rank.alias("share"))
    )
    for index, (name, measure) in enumerate(measures.items()):
        lookup = ranks.filter(col("measure") == index).select(
            col("value").alias("_value"), col("share").alias(name)
        )
        join_condition = measure.cast("double").eqNullSafe(col("_value"))
        df = df.join(lookup, join_condition, "left").drop("_value")
    return df


def with_row_numbers(
    df: DataFrame, group_column: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the `row_number()` within each group. Large groups can span partitions."""
    numbered, _ = _with_cumulative_weight(df, [group_column, *order], lit(1))
    group_offsets = truncate_lineage(
        numbered.groupBy(group_column).agg(F.min("before").alias("start"))
    )
    position = (col("before") - col("start") + 1).alias("position")
    return numbered.join(group_offsets, group_column).select(*df.columns, position)


def _with_cumulative_weight(
    df: DataFrame, order: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, int]:
    """Add `before`, the cumulative weight of preceding rows, and also return the total weight."""
    # Range boundaries are sampled, so materialise the partitioning before two passes rely on it.
    repartitioned = df.repartitionByRange(*order)
    materialised = truncate_lineage(
        repartitioned.withColumn("range", spark_partition_id())
    )
    partition_weights = dict(materialised.groupBy("range").agg(F.sum(weight)).collect())
    offsets = [0]
    for partition_id in range(max(partition_weights, default=-1) + 1):
        offsets.append(offsets[-1] + partition_weights.get(partition_id, 0))
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[col("range")]
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialised.withColumn("before", offset + F.sum(weight).over(window) - weight),
        offsets[-1],
    )


def _unpivot_measures(measures: Iterable[Column]) -> Column:
    values = array(*(measure.cast("double") for measure in measures))
    return posexplode(values).alias("measure", "value")


def _measure_offset(row_count: int) -> Column:
    return col("measure").cast("long") * row_count


def _sort_key(value: Column, tie_break: Column) -> Column:
    return struct(value.cast("double").alias("value"), tie_break.alias("tie_break"))
