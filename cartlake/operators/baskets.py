"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from cartlake.sources.workspace import truncate_lineage

TILE_SIZE = 32


def find_frequent_pairs(
    baskets: DataFrame, min_baskets: int = 2, tile: int = TILE_SIZE
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_baskets` of the `items` arrays.

    Returns `item_a` < `item_b` with `baskets_both`, `baskets_a`, `baskets_b` and `baskets_all`,
    the number of non-empty baskets. Counts are exact, and no basket is truncated. Identical baskets
    are exploded once, with a weight. Baskets with more than `tile` items are pruned of items below
    minimum support, then split into tiles and repartitioned. Each row therefore explodes into at
    most `tile` squared pairs, which are partially aggregated before the shuffle.
    """
    sorted_items = sort_array(array_distinct(array_compact("items"))).alias("items")
    unique_baskets = (
        baskets.select(sorted_items).filter(size("items") > 0).groupBy("items").count()
    )
    unique_baskets = truncate_lineage(
        unique_baskets.withColumn("basket", monotonically_increasing_id())
    )
    (total_baskets,) = unique_baskets.agg(F.sum("count")).first()

    exploded_items = explode("items").alias("item")
    support = truncate_lineage(
        unique_baskets.select(exploded_items, "count")
        .groupBy("item")
        .agg(F.sum("count").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    small_baskets = unique_baskets.filter(size("items") <= tile).select(
        col("items").alias("left"), col("items").alias("right"), "count"
    )
    large_baskets = (
        unique_baskets.filter(size("items") > tile)
        .select("basket", "count", exploded_items)
        .join(support, "item", "left_semi")
        .groupBy("basket", "count")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    pairs = (
        small_baskets.unionByName(_explode_tiles(large_baskets, tile))
        .withColumn("item_a", explode("left"))
        .withColumn("item_b", explode("right"))
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("baskets_both"))
        .filter(col("baskets_both") >= min_baskets)
    )
    return (
        pairs.join(support.toDF("item_a", "baskets_a"), "item_a")
        .join(support.toDF("item_b", "baskets_b"), "item_b")
        .withColumn("baskets_all", lit(total_baskets).cast("long"))
    )


def _explode_tiles(baskets: DataFrame, tile: int) -> DataFrame:
    """Split sorted baskets into blocks, and pair each block with itself and every later block."""

    def explode_block_starts(first_index: Column) -> Column:
        return explode(sequence(first_index, size("items"), lit(tile)))

    def slice_block(start_column: str) -> Column:
        return F.slice("items", col(start_column), tile)

    return (
        baskets.withColumn("row", explode_block_starts(lit(1)))
        .withColumn("column", explode_block_starts(col("row")))
        .withColumns({"left": slice_block("row"), "right": slice_block("column")})
        .drop("items")
        .repartition("basket", "row", "column")
        .select("left", "right", "count")
    )
