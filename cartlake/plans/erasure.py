"""Erasure of deleted accounts' data from a lean lake."""

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cartlake.operators.sieve import build_bloom_filter, split_by_bloom_filter
from cartlake.plans import bronze, compaction, etl
from cartlake.plans.merge import require_compatible_schema
from cartlake.plans.silver import LEAN, SilverLoad
from cartlake.schemas import TEXT, USER_EVENT_SCHEMA, record
from cartlake.session import run_concurrently
from cartlake.sources import files
from cartlake.sources.lake import Lake
from cartlake.sources.local import create_empty_df, create_small_df
from cartlake.sources.summaries import SUMMARIES_SUFFIX
from cartlake.sources.table import STAGED_SUFFIX, Table, filter_by_keys
from cartlake.sources.workspace import Snapshot, snapshots

log = logging.getLogger(__name__)

# Glob patterns for temporary copies left next to a table by interrupted compactions and edits.
TEMP_COPY_PATTERNS = (
    f"{compaction.COPY_SUFFIX}-*",
    f"{STAGED_SUFFIX}-*",
    f"{SUMMARIES_SUFFIX}/*{STAGED_SUFFIX}-*",
)


def erase_deleted_accounts(lake: Lake, profiles: DataFrame) -> bool:
    """Erase every account that has no profile, and return whether any work was needed.

    Only affected Bronze partitions are rewritten, and rows with a null `user_id` are kept. Silver
    and Gold are then reloaded, because an erased row may have superseded another user's version of
    the same event. A reload marker is written before any rows are deleted, so an interrupted run
    can safely be retried.
    """
    spark = lake.spark
    marker_path = f"{lake.state}/reload_due.txt"
    require_compatible_schema(
        lake.silver_events,
        LEAN.events(create_empty_df(spark, USER_EVENT_SCHEMA)).columns,
    )
    bronze_tables = [lake.bronze_events, lake.bronze_orders]
    silver_tables = [lake.silver_events, lake.silver_sessions]
    run_concurrently(spark, compaction.recover, bronze_tables + silver_tables)
    target_tables = [
        *bronze_tables,
        compaction.get_staging_table(lake.bronze_events),
        *_find_temp_copies(bronze_tables + silver_tables),
    ]
    for path in (lake.json_archive, f"{lake.root}/quarantine", lake.segments):
        if files.has_data_files(spark, path):
            log.warning(
                "The undecoded messages in %s are left to their retention", path
            )

    with snapshots(spark) as snapshot:
        scan_results = run_concurrently(
            spark, partial(_find_affected_partitions, profiles, snapshot), target_tables
        )
        needs_reload = any(
            partitions for partitions, _ in scan_results
        ) or files.read_line(spark, marker_path)
        # Scan Silver only if a reload is not already required.
        if not needs_reload and all(
            _find_deleted_accounts(profiles, table).isEmpty() for table in silver_tables
        ):
            return False
        files.write_line(spark, marker_path, "accounts were erased")
        for table, (partitions, deleted_df) in zip(target_tables, scan_results):
            table.edit(
                partitions,
                partial(_exclude_deleted_accounts, profiles, table, deleted_df),
            )
    silver_load = SilverLoad(lake, bronze.read_events(lake), LEAN)
    silver_load.store_events()
    silver_load.store_sessions()
    etl.publish_lean(lake, silver_load.all_events(), silver_load.all_sessions())
    silver_load.save_progress()
    files.write_line(spark, marker_path, "")
    return True


def _find_deleted_accounts(profiles: DataFrame, table: Table) -> DataFrame:
    """Return the `user_hash` of each deleted account, once per partition that contains it.

    Raw user IDs are omitted because an interrupted run leaves its snapshots on disk.
    """
    table.recover()
    user_ids_df = table.read(
        record(**dict.fromkeys(("user_id", *table.partition_by), TEXT))
    )
    deleted_df = (
        user_ids_df.dropna(subset="user_id")
        .distinct()
        .join(profiles, "user_id", "left_anti")
    )
    return deleted_df.select(
        xxhash64("user_id").alias("user_hash"), *table.partition_by
    )


def _find_affected_partitions(
    profiles: DataFrame, snapshot: Snapshot, table: Table
) -> tuple[set[str], DataFrame]:
    """Return the partitions to rewrite and the deleted accounts in them, using a single scan."""
    deleted_df = snapshot(_find_deleted_accounts(profiles, table))
    return table.partitions_of(deleted_df), deleted_df


def _exclude_deleted_accounts(
    profiles: DataFrame, table: Table, deleted: DataFrame, rows: DataFrame
) -> DataFrame:
    """Filter out rows of deleted accounts, shuffling only those that match the Bloom filter."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, xxhash64("user_id"), build_bloom_filter(deleted, col("user_hash"))
    )
    null_user_df = create_small_df(table.spark, [(None,)], "user_id string")
    retained_ids_df = profiles.select("user_id").union(null_user_df)
    false_positives_df = filter_by_keys(
        candidates_df, retained_ids_df, ["user_id"], "left_semi"
    )
    return unmatched_df.unionByName(table.gathered(false_positives_df))


def _find_temp_copies(tables: Iterable[Table]) -> Iterator[Table]:
    for table, pattern in product(tables, TEMP_COPY_PATTERNS):
        for replica in table.copies():
            for path in files.glob_paths(table.spark, replica.path + pattern):
                yield Table(table.spark, path, table.partition_by)
