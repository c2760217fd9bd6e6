"""File layout reports for event tables, used to plan and verify compaction."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.types import DateType

from cartlake.functions.measures import fingerprint, aggregate_measures
from cartlake.functions.times import (
    DAY_PARTITION_COLUMNS,
    partition_date,
    parse_timestamp_column,
)
from cartlake.schemas import DOUBLE, INT, TEXT, TIMESTAMP, record
from cartlake.sources.local import create_small_df
from cartlake.sources.table import Table

# Fallback schema with the columns the reports need, for tables with no files to infer one from.
_REPORT_INPUT_SCHEMA = record(
    event_id=TEXT,
    event_timestamp=TIMESTAMP,
    price=DOUBLE,
    event_date=DateType(),
    **dict.fromkeys(DAY_PARTITION_COLUMNS, INT),
)


def count_files_per_partition(table: Table) -> dict[str, int]:
    """Return the current number of non-empty files in each partition."""
    return dict(
        _read_with_first_row_flag(table)
        .filter("_opens_file")
        .groupBy(table.partition())
        .count()
        .collect()
    )


def summarise_daily_layout(table: Table) -> DataFrame:
    """Return the row count, distinct event id count, price sum and file count per `event_date`."""
    return _aggregate_by_day(table).drop("partition")


def compare_layouts(
    table: Table, files_before: Mapping[str, int], rewritten_partitions: Collection[str]
) -> DataFrame:
    """Join the daily layout after compaction to the earlier `count_files_per_partition` result."""
    before_df = create_small_df(
        table.spark, files_before.items(), "partition string, files_before long"
    )
    return (
        _aggregate_by_day(table)
        .join(before_df, "partition", "left")
        .select(
            "event_date",
            col("partition").isin(list(rewritten_partitions)).alias("rewritten"),
            "row_count",
            "distinct_event_ids",
            "price_sum",
            "files_before",
            col("file_count").alias("files_after"),
        )
    )


def summarise_partitions(table: Table) -> DataFrame:
    """Return total and distinct row counts, event time range and file count per partition."""
    df = _read_with_first_row_flag(table)
    event_time = parse_timestamp_column(df, "event_timestamp")
    return aggregate_measures(
        df,
        table.partition_by,
        row_count=count("*"),
        distinct_rows=count_distinct(fingerprint(df.drop("_opens_file").columns)),
        first_event=F.min(event_time),
        last_event=F.max(event_time),
        file_count=count_if("_opens_file"),
    )


def _aggregate_by_day(table: Table) -> DataFrame:
    measures = {
        "row_count": count("*"),
        "distinct_event_ids": count_distinct("event_id"),
        "price_sum": F.sum("price"),
        "file_count": count_if("_opens_file"),
    }
    event_date = (
        partition_date()
        if table.partition_by == DAY_PARTITION_COLUMNS
        else col("event_date")
    )
    daily_df = aggregate_measures(
        _read_with_first_row_flag(table), table.partition_by, **measures
    )
    return daily_df.select(
        table.partition().alias("partition"), event_date.alias("event_date"), *measures
    )


def _read_with_first_row_flag(table: Table) -> DataFrame:
    """Read the table with an `_opens_file` flag that is true for the first row of each file."""
    if not table.exists():
        return table.read(_REPORT_INPUT_SCHEMA).withColumn("_opens_file", lit(False))
    return table.read().withColumn("_opens_file", col("_metadata.row_index") == 0)
