"""Streaming sinks. Table sinks are idempotent, so replaying a batch is safe."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartlake.sources.table import Table
from cartlake.sources.topics import MESSAGE_ID_COLUMNS
from cartlake.sources.workspace import snapshots

CONSOLE_ROWS = 10


@dataclass(frozen=True)
class OutputTable:
    """The target table of a started stream, with the storage columns to drop or rename on read."""

    table: Table
    schema: StructType
    hidden: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Return the rows written so far."""
        df = self.table.read(self.schema).drop(*self.hidden)
        return df.withColumnsRenamed(dict(self.renamed))


class MessageAppender:
    """Appends batches of decoded messages to a table with exactly-once semantics.

    Spark's file sink relies on a metadata log for this guarantee, which prevents compaction. This
    sink keeps the table a plain directory instead. Only the first batch after startup can be a
    replay, so that batch skips any offsets already stored under its batch id.

    With `rows_per_file`, a batch of n rows adds at most `max(1, n // rows_per_file)` files to a
    partition. Without it, Spark sizes the files by bytes.
    """

    def __init__(self, table: Table, rows_per_file: int | None = None) -> None:
        self._table = table
        self._rows_per_file = rows_per_file
        self._may_be_replay = True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        df = batch.withColumn("batch_id", lit(batch_id).cast("long"))
        needs_dedup = self._may_be_replay and self._table.exists()
        if needs_dedup or self._rows_per_file:
            # Both need a second pass, so materialize to avoid fetching and decoding messages twice.
            with snapshots(self._table.spark) as snapshot:
                df = snapshot(df)
                self._append(self._not_stored(df, batch_id) if needs_dedup else df, df)
        else:
            self._table.append(df)
        self._may_be_replay = False

    def _not_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        table = self._table
        pruned_df = table.read(df.schema).filter(
            table.in_partitions(table.partitions_of(df))
        )
        existing_df = pruned_df.filter(col("batch_id") == batch_id)
        return df.join(existing_df, list(MESSAGE_ID_COLUMNS), "left_anti").select(
            *df.columns
        )

    def _append(self, new_df: DataFrame, batch: DataFrame) -> None:
        table = self._table
        if not self._rows_per_file:
            table.append(new_df)
            return
        row_counts = batch.groupBy(table.partition()).count().collect()
        file_counts = {
            partition: max(1, num_rows // self._rows_per_file)
            for partition, num_rows in row_counts
        }
        if file_counts:
            table.write_packed(
                new_df, file_counts, F.hash(*MESSAGE_ID_COLUMNS), "append"
            )


def build_append_writer(
    df: DataFrame, table: Table, rows_per_file: int | None = None
) -> DataStreamWriter:
    """Build a writer that appends decoded messages. Requires their partition and offset columns."""
    return df.writeStream.foreachBatch(MessageAppender(table, rows_per_file))


def build_file_writer(df: DataFrame, table: Table) -> DataStreamWriter:
    """Build an exactly-once file sink writer for finalized rows, such as closed windows."""
    writer = df.writeStream.format("parquet").option("path", table.path)
    return writer.partitionBy(*table.partition_by)


def build_upsert_writer(
    df: DataFrame, table: Table, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a running aggregate by key."""
    return df.writeStream.foreachBatch(
        lambda batch, _: table.upsert(batch, key_columns)
    )


def build_console_writer(
    windows_df: DataFrame, num_rows: int = CONSOLE_ROWS
) -> DataStreamWriter:
    """Print the latest updated windows. Spark's console sink would collect the whole batch."""
    return windows_df.writeStream.foreachBatch(
        lambda batch, _: batch.orderBy(desc("window_start")).show(
            num_rows, truncate=False
        )
    )
