"""A Parquet table abstraction with append, overwrite and upsert operations."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence, Set
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    equal_null,
    ifnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartlake.operators.sieve import (
    build_bloom_filter,
    build_duplicate_key_bloom_filter,
    split_by_bloom_filter,
)
from cartlake.session import overridden, configure_session
from cartlake.sources import files
from cartlake.sources.local import create_empty_df, create_small_df
from cartlake.sources.workspace import PARQUET_OPTIONS, Snapshot, own_folder, snapshots

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STAGED_SUFFIX = "_staged"
ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# "replace" overwrites the whole table; "swap" is a dynamic partition overwrite.
WriteMode = Literal["append", "replace", "swap"]


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, with optional mirrors that receive every write.

    Partition columns must be numbers or dates. Concurrent writers are not supported.

    New rows are rebalanced by partition before writing (see `gathered`). Pass `gather=False` for
    rows that are already clustered, such as those read from a table with the same partitioning.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    mirrors: tuple[str, ...] = ()

    def copies(self) -> list["Table"]:
        """Return the primary copy and each mirror as standalone tables."""
        return [
            Table(self.spark, path, self.partition_by)
            for path in (self.path, *self.mirrors)
        ]

    def exists(self) -> bool:
        """Return whether data files exist. An empty write to a partitioned table creates none."""
        return files.has_data_files(self.spark, self.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table.

        Given a schema, select its columns in order and treat a missing table as empty.
        """
        if schema is None:
            return self.spark.read.parquet(self.path)
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def count(self) -> int:
        """Return the row count from the Parquet footers, or 0 if the table does not exist."""
        return self.read(StructType()).count() if self.exists() else 0

    def replace(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Overwrite the whole table and return a fresh read of it."""
        self.recover()
        self._write_first_and_copy(df, "replace", gather)
        return self.read(df.schema)

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append rows to the table."""

        def append_to_replica(replica: Table, incoming_df: DataFrame) -> None:
            replica._write(
                replica.gathered(incoming_df) if gather else incoming_df, "append"
            )

        self._change(df, append_to_replica, gather=gather)

    def append_missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        find_partitions: Callable[["Table", DataFrame, str], Set[str]] | None = None,
        gather: bool = True,
    ) -> None:
        """Idempotently append the rows whose key does not exist in any partition.

        Keys must not be null. They are compared without the other columns, whether most are new or
        most already exist. `find_partitions` returns the partitions to scan for the first key
        column, so that the rest can be pruned.
        """

        def append_new_rows(replica: Table, incoming_df: DataFrame) -> None:
            existing_df = replica.read(incoming_df.schema)
            if find_partitions is not None:
                existing_df = existing_df.filter(
                    replica.in_partitions(
                        find_partitions(replica, incoming_df, key_columns[0])
                    )
                )
            with snapshots(self.spark) as snapshot:
                unshuffled_df, anti_joined_df = _find_new_rows(
                    incoming_df, existing_df.select(*key_columns), snapshot
                )
                anti_joined_df = (
                    anti_joined_df if gather else replica.gathered(anti_joined_df)
                )
                replica.append(unshuffled_df.unionByName(anti_joined_df), gather)

        self._change(df, append_new_rows, rereads=True, gather=gather)

    def write_packed(
        self,
        df: DataFrame,
        file_counts: Mapping[str, int],
        bucket_key: Column,
        mode: WriteMode,
    ) -> None:
        """Write the primary copy with a fixed number of files per partition, one task per file.

        Args:
            df: The rows to write. Rows in partitions missing from `file_counts` are dropped.
            file_counts: The number of files for each partition.
            bucket_key: An integer expression that distributes a partition's rows across its files.
                It must be deterministic across task retries.
            mode: The write mode.
        """
        task_offsets = list(accumulate(file_counts.values(), initial=0))
        task_ranges = zip(file_counts, task_offsets, file_counts.values())
        lookup_df = create_small_df(
            self.spark, task_ranges, "_partition string, _start int, _files int"
        )
        keyed_df = df.withColumns(
            {"_partition": self.partition(), "_spread": bucket_key}
        )
        task_id = (col("_start") + pmod("_spread", "_files")).alias("_task")
        assigned_df = keyed_df.join(lookup_df, "_partition").select(
            *df.columns, task_id
        )
        self._write(
            assigned_df.repartitionById(task_offsets[-1], "_task").drop("_task"), mode
        )

    def swap_in(self, staging_table: "Table", schema: StructType) -> None:
        """Overwrite the primary copy's partitions from a staging table, keeping its file layout."""
        isolated_session = configure_session(self.spark.newSession())
        with overridden(isolated_session, ONE_TASK_PER_FILE):
            self._write(
                Table(isolated_session, staging_table.path).read(schema), "swap"
            )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        delete_keys_df: DataFrame | None = None,
    ) -> None:
        """Idempotently upsert `df`, replacing all existing rows that have the same keys.

        Args:
            df: The new rows. They are computed once, and may be derived from this table.
            key_columns: The columns that identify a row, compared with null-safe equality.
            delete_keys_df: All keys to delete before inserting. Defaults to the keys of `df`, so
                it is only needed when some keys have no replacement row.
        """
        self.recover()
        if not any(replica.exists() for replica in self.copies()):
            self.append(df)
            return
        with snapshots(self.spark) as snapshot:
            df = snapshot(df)
            delete_keys_df = (
                df.select(*key_columns).distinct()
                if delete_keys_df is None
                else delete_keys_df
            )
            for replica in self.copies():
                replica._upsert(df, key_columns, delete_keys_df)

    def edit(
        self,
        rewrite_partitions: Set[str],
        filter_existing: Callable[[DataFrame], DataFrame],
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Delete rows from the given partitions of the primary copy, and insert into any partition.

        Insert-only partitions are appended to. The others are staged in full, with all their
        stored columns and without a shuffle, and then overwritten using a write-ahead journal.

        Args:
            rewrite_partitions: The partitions that may have rows deleted.
            filter_existing: Returns the rows to retain from those partitions.
            inserts_df: New rows. They are read twice, and must not be derived from this table.
        """
        primary = self.copies()[0]
        primary.recover()
        rewrite_partitions = {
            name
            for name in rewrite_partitions
            if files.has_data_files(self.spark, f"{self.path}/{name}")
        }
        if inserts_df is not None:
            primary.append(inserts_df.filter(~self.in_partitions(rewrite_partitions)))
        if not rewrite_partitions:
            return
        staged_df = filter_existing(self._with_all_columns(rewrite_partitions))
        if inserts_df is not None:
            staged_inserts_df = self.gathered(
                inserts_df.filter(self.in_partitions(rewrite_partitions))
            )
            staged_df = staged_df.unionByName(
                staged_inserts_df, allowMissingColumns=True
            )
        with own_folder(self.spark, self.path + STAGED_SUFFIX) as staging_dir:
            Table(self.spark, staging_dir, self.partition_by)._write(
                staged_df, "append"
            )
            journal_entry = [
                staging_dir,
                sorted(rewrite_partitions),
                staged_df.schema.jsonValue(),
            ]
            files.write_line(self.spark, self._journal(), json.dumps(journal_entry))
            primary.recover()

    def recover(self) -> None:
        """Complete any pending overwrite journaled by `edit`. All other changes call this first."""
        for replica in self.copies():
            if not (journal_entry := files.read_line(self.spark, replica._journal())):
                continue
            staging_dir, partitions, schema_json = json.loads(journal_entry)
            if not files.exists(self.spark, staging_dir):
                raise FileNotFoundError(
                    f"{replica.path} cannot be recovered without {staging_dir}"
                )
            staged_df = Table(self.spark, staging_dir).read(
                StructType.fromJson(schema_json)
            )
            replica._write(staged_df, "swap" if self.partition_by else "replace")
            # Dynamic overwrite skips partitions with no rows, so overwrite them with an empty file.
            empty_df = create_empty_df(
                self.spark, staged_df.drop(*self.partition_by).schema
            )
            for name in partitions:
                if not files.exists(self.spark, f"{staging_dir}/{name}"):
                    empty_df.write.mode("overwrite").parquet(f"{replica.path}/{name}")
            files.write_line(self.spark, replica._journal(), "")

    def partition(self) -> Column:
        """Return an expression for a row's partition path, such as `year=2025/month=1`."""
        path_segments = [
            concat(
                lit(f"{name}="), ifnull(col(name).cast("string"), lit(NULL_PARTITION))
            )
            for name in self.partition_by
        ]
        return concat_ws("/", *path_segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partitions of `df`. Date partitioning keeps the result small."""
        return {name for (name,) in df.select(self.partition()).distinct().collect()}

    def in_partitions(self, names: Collection[str]) -> Column:
        """Return a predicate that prunes a scan to the named partitions."""
        return self.partition().isin(list(names))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition, letting Spark split skewed partitions and coalesce small ones."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _journal(self) -> str:
        """Return the journal path, outside the table directory as an overwrite may delete that."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_{name}.journal"

    def _with_all_columns(self, partitions: Set[str]) -> DataFrame:
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        df = reader.parquet(*(f"{self.path}/{name}" for name in partitions))
        # When only the null partition is read, Spark infers the void type, which it cannot write.
        void_columns = [name for name, dtype in df.dtypes if dtype == "void"]
        return df.withColumns({name: col(name).cast("string") for name in void_columns})

    def _upsert(
        self, df: DataFrame, key_columns: Sequence[str], delete_keys_df: DataFrame
    ) -> None:
        if set(self.partition_by) - set(key_columns):
            self._upsert_scattered(df, key_columns, delete_keys_df)
            return
        stale_df = delete_keys_df
        if not self.partition_by:
            stale_df = filter_by_keys(
                self.read(df.schema), delete_keys_df, key_columns, "left_semi"
            )
        self.edit(
            self.partitions_of(stale_df),
            lambda existing_df: filter_by_keys(
                existing_df, delete_keys_df, key_columns, "left_anti"
            ),
            df,
        )

    def _upsert_scattered(
        self, df: DataFrame, key_columns: Sequence[str], delete_keys_df: DataFrame
    ) -> None:
        """Upsert keys that may be in any partition, using a Bloom filter to prefilter the joins."""
        key_hash = xxhash64(
            *(col(name).try_cast(df.schema[name].dataType) for name in key_columns)
        )
        bloom_filter = build_bloom_filter(delete_keys_df, key_hash)

        def drop_stale_rows(existing_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = split_by_bloom_filter(
                existing_df, key_hash, bloom_filter
            )
            return unmatched_df.unionByName(
                self.gathered(
                    filter_by_keys(matched_df, delete_keys_df, key_columns, "left_anti")
                )
            )

        candidates_df, _ = split_by_bloom_filter(
            self.read(df.schema), key_hash, bloom_filter
        )
        self.edit(
            self.partitions_of(
                filter_by_keys(candidates_df, delete_keys_df, key_columns, "left_semi")
            ),
            drop_stale_rows,
            df,
        )

    def _change(
        self,
        df: DataFrame,
        write_fn: Callable[["Table", DataFrame], None],
        rereads: bool = False,
        gather: bool = True,
    ) -> None:
        """Apply a write to each replica independently, so a rerun repairs any that fell behind."""
        self.recover()
        replicas = self.copies()
        if not any(replica.exists() for replica in replicas):
            self._write_first_and_copy(df, "append", gather)
        elif not (self.mirrors or rereads):
            write_fn(self, df)
        else:
            with snapshots(self.spark) as snapshot:
                snapshot_df = snapshot(df)
                for replica in replicas:
                    write_fn(replica, snapshot_df)

    def _write_first_and_copy(
        self, df: DataFrame, mode: WriteMode, gather: bool
    ) -> None:
        """Write the primary copy, then replicate it to the mirrors with no recompute or shuffle."""
        self._write(self.gathered(df) if gather else df, mode)
        for mirror in self.copies()[1:]:
            mirror._write(self.read(df.schema), mode)

    def _write(self, df: DataFrame, mode: WriteMode) -> None:
        writer = df.write.mode("append" if mode == "append" else "overwrite")
        writer = writer.option(
            "partitionOverwriteMode", "dynamic" if mode == "swap" else "static"
        )
        writer.options(**PARQUET_OPTIONS).partitionBy(*self.partition_by).parquet(
            self.path
        )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_columns: Sequence[str],
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join against the keys in `keys_df`."""
    aliased_keys_df = keys_df.select(
        *(col(name).alias(f"_listed_{name}") for name in key_columns)
    )
    return df.join(
        aliased_keys_df,
        [equal_null(name, f"_listed_{name}") for name in key_columns],
        how,
    )


def _find_new_rows(
    df: DataFrame, existing_keys_df: DataFrame, snapshot: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key is not in `existing_keys_df`, as (unshuffled, anti-joined).

    The first Bloom filter holds the keys that occur more than once across both inputs. The second
    holds its false positives: new keys that match it anyway. Only rows that match both filters
    could be either new or existing, so only they go through the final anti join.
    """
    key_columns = existing_keys_df.columns
    key_hash = xxhash64(*existing_keys_df.columns)
    duplicate_filter = snapshot(
        build_duplicate_key_bloom_filter(
            df.select(*key_columns).union(existing_keys_df), key_hash
        )
    )
    candidates_df, definitely_new_df = split_by_bloom_filter(
        df, key_hash, duplicate_filter
    )
    matched_keys_df, _ = split_by_bloom_filter(
        existing_keys_df, key_hash, duplicate_filter
    )
    false_positive_filter = snapshot(
        build_bloom_filter(
            candidates_df.join(matched_keys_df, key_columns, "left_anti"), key_hash
        )
    )
    ambiguous_df, _ = split_by_bloom_filter(
        candidates_df, key_hash, false_positive_filter
    )
    matched_keys_df, _ = split_by_bloom_filter(
        existing_keys_df, key_hash, false_positive_filter
    )
    return definitely_new_df, ambiguous_df.join(
        matched_keys_df, key_columns, "left_anti"
    )
