"""Batch ingestion and reads for the Bronze layer, which stores every row as received."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, current_timestamp, lit, spark_partition_id
from pyspark.sql.types import StructType

from cartlake.functions.json_text import as_one_line, is_object
from cartlake.functions.times import calendar_columns, with_parsed_timestamp
from cartlake.operators.events import INGESTION_TIME_COLUMN
from cartlake.schemas import (
    SESSION_EVENT_SCHEMA,
    TIMESTAMP,
    USER_EVENT_SCHEMA,
    with_fields,
)
from cartlake.sources import files
from cartlake.sources.formats import validate_format, read_files
from cartlake.sources.lake import Lake
from cartlake.sources.local import create_empty_df
from cartlake.sources.table import Table

log = logging.getLogger(__name__)

BRONZE_FORMATS = ("parquet", "json")
EXPORTED_EVENT_SCHEMA = with_fields(SESSION_EVENT_SCHEMA, ingestion_timestamp=TIMESTAMP)
# Raw writes shuffle a partition only if its files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 10_000


def overwrite_raw_table(
    table: Table, df: DataFrame, timestamp_col: str = "event_timestamp"
) -> DataFrame:
    """Overwrite a table with raw rows, partitioned by time.

    Rows with unparseable timestamps share one partition.
    """
    return table.replace(
        _repartition_for_write(
            table, _with_partition_columns(table, df, timestamp_col)
        ),
        gather=False,
    )


def append_raw_rows(
    table: Table, df: DataFrame, timestamp_col: str = "event_timestamp"
) -> None:
    """Append raw rows to a table, partitioned as in `overwrite_raw_table`."""
    table.append(
        _repartition_for_write(
            table, _with_partition_columns(table, df, timestamp_col)
        ),
        gather=False,
    )


def load_event_files(
    table: Table, path: str, schema: StructType = SESSION_EVENT_SCHEMA
) -> DataFrame:
    """Overwrite the table with exported JSON Lines events, recording each row's source file.

    The current time is added as the ingestion timestamp unless the schema already has that column.
    """
    events_df = read_files(table.spark, path, "json", schema)
    ingestion_cols = (
        {}
        if INGESTION_TIME_COLUMN in schema.names
        else {INGESTION_TIME_COLUMN: current_timestamp()}
    )
    bronze_df = events_df.withColumns(
        {**ingestion_cols, "source_file": col("_metadata.file_path")}
    )
    return _log_table_stats(
        table,
        table.replace(_with_partition_columns(table, bronze_df, "event_timestamp")),
    )


def load_orders(table: Table, orders_df: DataFrame) -> DataFrame:
    """Overwrite the table with an order export, adding the ingestion timestamp."""
    bronze_df = orders_df.withColumn(INGESTION_TIME_COLUMN, current_timestamp())
    return _log_table_stats(
        table, overwrite_raw_table(table, bronze_df, "order_timestamp")
    )


def load_dimension(table: Table, df: DataFrame, source: str = "generator") -> DataFrame:
    """Overwrite a dimension table, adding the ingestion timestamp and source system."""
    bronze_df = df.withColumns(
        {INGESTION_TIME_COLUMN: current_timestamp(), "data_source": lit(source)}
    )
    return _log_table_stats(table, table.replace(bronze_df))


def to_archive_lines(messages_df: DataFrame) -> DataFrame:
    """Filter to messages that are JSON objects and return each as a `line` with its topic partition."""
    value = col("message_value")
    return messages_df.filter(is_object(value)).select(
        as_one_line(value).alias("line"), "topic_partition"
    )


def backfill_archive(lake: Lake, messages_df: DataFrame) -> None:
    """Overwrite the JSON archive from stored messages, using the streaming writer's layout."""
    writer = to_archive_lines(messages_df).write.partitionBy("topic_partition")
    writer.mode("overwrite").text(lake.json_archive)


def read_events(
    lake: Lake,
    bronze_format: str = "parquet",
    json_schema: StructType = USER_EVENT_SCHEMA,
) -> DataFrame:
    """Read Bronze events from the Parquet table or the JSON archive.

    Returns an empty DataFrame if the source has no data files.
    """
    is_parquet = validate_format(bronze_format, BRONZE_FORMATS) == "parquet"
    path = lake.bronze_events.path if is_parquet else lake.json_archive
    if not files.has_data_files(lake.spark, path):
        return create_empty_df(lake.spark, json_schema)
    return read_files(
        lake.spark, path, bronze_format, None if is_parquet else json_schema
    )


def _with_partition_columns(
    table: Table, df: DataFrame, timestamp_col: str
) -> DataFrame:
    dated_df = with_parsed_timestamp(df, timestamp_col, "_time").withColumns(
        calendar_columns("_time", table.partition_by)
    )
    return dated_df.drop("_time")


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Shuffle only the table partitions that would otherwise be written as small files."""
    task_ids_df = df.select(*table.partition_by, spark_partition_id().alias("_task"))
    task_counts_df = task_ids_df.groupBy(*task_ids_df.columns).count()
    avg_counts_df = task_counts_df.groupBy(*table.partition_by).agg(
        avg("count").alias("rows_per_file")
    )
    dense_partitions = table.partitions_of(
        avg_counts_df.filter(col("rows_per_file") >= MIN_ROWS_PER_FILE)
    )
    is_dense = table.in_partitions(dense_partitions)
    return df.filter(is_dense).union(table.gathered(df.filter(~is_dense)))


def _log_table_stats(table: Table, stored_df: DataFrame) -> DataFrame:
    log.info("Loaded %d rows into %s", stored_df.count(), table.path)
    return stored_df
