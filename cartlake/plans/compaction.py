"""Small-file compaction for Bronze event tables."""

import logging
import math
from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, shiftright, struct, to_date
from pyspark.sql.types import StructType

from cartlake.functions.measures import row_hash, aggregate_measures
from cartlake.functions.times import parse_timestamp_column
from cartlake.plans.periods import Period
from cartlake.session import run_concurrently
from cartlake.sources import files
from cartlake.sources.table import Table
from cartlake.sources.workspace import own_folder

log = logging.getLogger(__name__)

TARGET_FILES = 16
WHOLE_TABLE_TARGET_FILES = 8
FILE_BYTES = 128 * 1024 * 1024
STAGING_SUFFIX = "_compacted_tmp"
COPY_SUFFIX = "_compacting"
# The journal holds the path of the verified copy during a swap and is empty otherwise.
JOURNAL_NAME = "_compaction"


class CompactionError(RuntimeError):
    """Raised when a table cannot be compacted safely. No data has been lost."""


def get_recent_period(today: date, days_back: int = 1) -> Period:
    """Return an open-ended period starting `days_back` days before `today`, including future dates."""
    return Period.days(today - timedelta(days=days_back))


def get_staging_table(table: Table) -> Table:
    """Return the staging table in the sibling directory that `compact_to_staging` writes to."""
    return Table(table.spark, table.path.rstrip("/") + STAGING_SUFFIX, ("event_date",))


def compact_to_staging(
    table: Table,
    period: Period,
    target_files: int | None = TARGET_FILES,
    file_bytes: int = FILE_BYTES,
) -> bool:
    """Compact a period into the staging table for review. Return whether it had any rows."""
    if not table.exists():
        return False
    df = _read_period(table, period)
    staging_table = get_staging_table(table)
    dated_df = df.withColumn(
        "event_date", to_date(parse_timestamp_column(df, "event_timestamp"))
    )
    file_counts = _plan_file_counts(staging_table, dated_df, target_files, file_bytes)
    if file_counts:
        staging_table.write_packed(
            dated_df, file_counts, _row_position_key(), "replace"
        )
    log.info("Compacted %d days into %s", len(file_counts), staging_table.path)
    return bool(file_counts)


def compact_in_place(
    table: Table,
    period: Period,
    target_files: int | None = TARGET_FILES,
    file_bytes: int = FILE_BYTES,
) -> list[str]:
    """Compact a period's daily partitions in place and return their names.

    Each partition gets one file and one task per `file_bytes`, capped at `target_files` unless that
    is `None`. The original files are kept until a complete copy has been verified against them, and
    the copy is kept until the swapped partitions have been verified too. If the job is interrupted,
    the next run first restores any missing rows.

    Pause other writers during compaction: rows written before the first verification cause it to
    fail, and rows written afterwards could be overwritten.
    """
    if files.exists(table.spark, f"{table.path}/_spark_metadata"):
        raise CompactionError(
            f"{table.path} belongs to a file sink, whose log lists the old files"
        )
    recover(table)
    if not table.exists():
        return []
    df = _read_period(table, period)
    file_counts = _plan_file_counts(table, df, target_files, file_bytes)
    if not file_counts:
        return []

    journal_path = f"{table.path}/{JOURNAL_NAME}"
    with own_folder(table.spark, table.path.rstrip("/") + COPY_SUFFIX) as temp_dir:
        temp_table = Table(table.spark, temp_dir, table.partition_by)
        temp_table.write_packed(df, file_counts, _row_position_key(), "append")
        get_checksums = partial(
            _compute_checksums, schema=df.schema, partitions=file_counts
        )
        expected, actual = run_concurrently(
            table.spark, get_checksums, [table, temp_table]
        )
        _verify_checksums(actual, expected)
        files.write_line(table.spark, journal_path, temp_dir)
        table.swap_in(temp_table, df.schema)
        _verify_checksums(get_checksums(table), expected)
        files.write_line(table.spark, journal_path, "")
    log.info(
        "Compacted %d days of %s into %d files",
        len(file_counts),
        table.path,
        sum(file_counts.values()),
    )
    return list(file_counts)


def compact_full_table(
    table: Table, target_files: int | None = WHOLE_TABLE_TARGET_FILES
) -> list[str]:
    """Compact all partitions in place, including rows with unparseable timestamps."""
    return compact_in_place(table, Period(), target_files)


def _read_period(table: Table, period: Period) -> DataFrame:
    df = table.spark.read.option("mergeSchema", True).parquet(table.path)
    if "event_timestamp" not in df.columns:
        raise ValueError(f"{table.path} has no event_timestamp column")
    return period.of(df)


def _plan_file_counts(
    target_table: Table, df: DataFrame, target_files: int | None, file_bytes: int
) -> dict[str, int]:
    """Return each partition's output file count by size, capped at the target and current counts."""
    if target_files is not None and target_files < 1:
        raise ValueError("target_files must be at least 1")
    first_rows_df = df.filter(col("_metadata.row_index") == 0)
    file_stats_df = first_rows_df.groupBy(target_table.partition()).agg(
        count("*"), F.sum("_metadata.file_size")
    )
    return {
        partition: min(
            target_files or num_files, num_files, math.ceil(total_bytes / file_bytes)
        )
        for partition, num_files, total_bytes in file_stats_df.collect()
    }


def _row_position_key() -> Column:
    """Hash the source file name and row index, so that even duplicate rows are distributed evenly."""
    return F.hash("_metadata.file_name", "_metadata.row_index")


def _compute_checksums(
    table: Table, schema: StructType, partitions: Collection[str]
) -> set[Row]:
    """Return the row count and two checksums for each partition."""
    hash_col = row_hash(schema.names)
    hashed_df = (
        table.read(schema)
        .filter(table.in_partitions(partitions))
        .withColumn("_hash", hash_col)
    )
    # Duplicate pairs cancel out under XOR. Summing the top 24 bits detects them without overflow.
    checksum_struct = struct(
        count("*"), bit_xor("_hash"), F.sum(shiftright("_hash", 40))
    )
    checksums_df = aggregate_measures(
        hashed_df, table.partition_by, sums=checksum_struct
    )
    return set(checksums_df.select(table.partition(), "sums").collect())


def _verify_checksums(actual: set[Row], expected: set[Row]) -> None:
    if mismatched := sorted({partition for partition, _ in actual ^ expected}):
        raise CompactionError(
            f"The copy differs from the source in {', '.join(mismatched)}"
        )


def recover(table: Table) -> None:
    """Restore rows lost in an interrupted swap, preserving any rows written since."""
    table.recover()
    journal_path = f"{table.path}/{JOURNAL_NAME}"
    temp_dir = files.read_line(table.spark, journal_path)
    if temp_dir:
        compacted_df = Table(table.spark, temp_dir, table.partition_by).read()
        table.append(compacted_df.exceptAll(table.read(compacted_df.schema)))
        files.write_line(table.spark, journal_path, "")
        log.warning(
            "Recovered from an interrupted compaction; %s can now be removed", temp_dir
        )
