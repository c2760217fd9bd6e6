"""Predefined queries that run the lake's jobs on a directory of raw tables.

Each query takes `(spark, source_dir)` and returns a DataFrame. Queries that write tables also
accept a `lake_root`, which defaults to a new directory under `spark.checkpoint.dir`. Each group's
`*_sql` module provides equivalent DuckDB SQL for cross-checking the results.
"""

QUERY_GROUPS = (
    "bronze",
    "silver",
    "incremental",
    "marts",
    "etl",
    "streams",
    "orders",
    "behaviour",
    "quality",
    "models",
)
