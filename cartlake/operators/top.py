"""Select the top N rows per key or across a whole DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based `position`.

    Spark also applies this limit before the shuffle, so a hot key shuffles only `n` rows per
    input task. This holds for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def greatest_per_key(
    df: DataFrame, key: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by the `by` columns descending with nulls last."""
    return top_n_per_key(df, key, [desc(column) for column in by], 1).drop("position")


def top(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows, with `position` as the first column. Only those rows are ranked."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")
