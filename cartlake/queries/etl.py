"""End-to-end ETL jobs, each returning an audit of the tables it wrote."""

from datetime import datetime
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.plans import bronze, erasure, etl
from cartlake.plans.audit import (
    BRONZE_EVENT_DATASETS,
    BRONZE_ORDER_DATASETS,
    LEAN_DATASETS,
    LEAN_USER_COUNT_EXPRS,
    WIDE_DATASETS,
    materialise_audit,
    audit,
)
from cartlake.plans.periods import FULL_LOAD, LoadSettings
from cartlake.queries.defaults import NOW
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table, get_raw_topic


def lean_from_parquet(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the raw events into Bronze as Parquet, then update Silver and Gold."""
    lake = Lake.at(spark, lake_root)
    bronze.overwrite_raw_table(
        lake.bronze_events, read_raw_table(spark, source_dir, "user_events")
    )
    return _run_catch_up_loads(lake, "parquet")


def lean_from_json(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Archive the event topic as JSON Lines, then update Silver and Gold from the archive."""
    lake = Lake.at(spark, lake_root)
    bronze.backfill_archive(
        lake, get_raw_topic(source_dir, "event_messages").read(spark)
    )
    return _run_catch_up_loads(lake, "json")


def wide(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Ingest the raw events, run the wide ETL on two mirrored roots, and count rows per root."""
    lake = Lake.mirrored_at(spark, lake_root)
    bronze.overwrite_raw_table(
        lake.bronze_events, read_raw_table(spark, source_dir, "user_events")
    )
    etl.run_wide_etl(
        lake, "parquet", LoadSettings("incremental", now), best_is_four=False
    )

    def audit_root(root: str) -> DataFrame:
        root_name = lit(basename(root)).alias("root")
        return audit(lake, WIDE_DATASETS, root).select(
            root_name, "layer", "dataset", "row_count"
        )

    return reduce(DataFrame.union, map(audit_root, lake.roots))


def erase_accounts(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Erase accounts that have no profile from a lean lake, loading the lake first if it is new."""
    lake = Lake.at(spark, lake_root)
    if not lake.bronze_events.exists():
        bronze.overwrite_raw_table(
            lake.bronze_events, read_raw_table(spark, source_dir, "user_events")
        )
        orders_df = read_raw_table(spark, source_dir, "order_events")
        bronze.overwrite_raw_table(lake.bronze_orders, orders_df, "order_timestamp")
        etl.run_lean_etl(lake, settings=FULL_LOAD)

    datasets = {**BRONZE_EVENT_DATASETS, **BRONZE_ORDER_DATASETS, **LEAN_DATASETS}
    before_df = materialise_audit(audit(lake, datasets)).withColumnRenamed(
        "row_count", "rows_before"
    )
    erasure.erase_deleted_accounts(
        lake, read_raw_table(spark, source_dir, "user_profiles")
    )
    after_df = audit(lake, datasets, user_count=LEAN_USER_COUNT_EXPRS)
    comparison_df = before_df.drop("event_count").join(after_df, ["layer", "dataset"])
    return comparison_df.withColumnRenamed("row_count", "rows_after")


def _run_catch_up_loads(lake: Lake, bronze_format: str) -> DataFrame:
    """Load the backlog, then any data that arrived meanwhile. Writes nothing without new data."""
    if etl.run_lean_etl(lake, bronze_format):
        etl.run_lean_etl(lake, bronze_format)
    return audit(lake, LEAN_DATASETS)
