"""Batch loads into Bronze."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics.quality import compare_copies
from cartlake.plans import bronze
from cartlake.session import run_concurrently
from cartlake.sources.formats import FORMATS, read_files, write_files
from cartlake.sources.lake import Lake
from cartlake.sources.raw import read_raw_table


def load_products(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the product dimension with the current catalog."""
    catalog_df = read_raw_table(spark, source_dir, "product_catalog")
    return bronze.load_dimension(Lake.at(spark, lake_root).bronze_products, catalog_df)


def load_users(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the user dimension with the current profiles."""
    profiles_df = read_raw_table(spark, source_dir, "user_profiles")
    return bronze.load_dimension(Lake.at(spark, lake_root).bronze_users, profiles_df)


def load_orders(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the order table with the order export, partitioned by month."""
    orders_df = read_raw_table(spark, source_dir, "batch_orders")
    return bronze.load_orders(Lake.at(spark, lake_root).bronze_orders, orders_df)


def format_fidelity(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Round-trip the raw events through each file format and count the rows that changed."""
    lake = Lake.at(spark, lake_root)
    events_df = read_raw_table(spark, source_dir, "user_events")

    def round_trip(file_format: str) -> DataFrame:
        path = lake.export_path(f"user_events_{file_format}")
        write_files(events_df, path, file_format, replace=True)
        return read_files(spark, path, file_format, events_df.schema)

    copies_by_format = dict(zip(FORMATS, run_concurrently(spark, round_trip, FORMATS)))
    return compare_copies(events_df, copies_by_format).withColumnRenamed(
        "copy", "file_format"
    )
