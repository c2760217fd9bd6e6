"""Summary tables that are refreshed incrementally by partition, whichever job changes the source.

Data files are immutable and their names are never reused, so a partition's file names show whether
its summary is stale. Each summary is stored next to its source table, with a manifest of the
file name fingerprints it was computed from.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cartlake.schemas import INT, TEXT, record
from cartlake.sources import files
from cartlake.sources.table import Table

SUMMARIES_SUFFIX = "_summaries"
INDEXED_IDS = ("event_id", "session_id")


def summary_of(
    table: Table,
    rows: DataFrame,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    gather: bool = True,
) -> DataFrame:
    """Return `transform(rows)`, recomputing only the partitions changed since the last call.

    Args:
        table: The partitioned source table. Only its primary copy is summarised.
        rows: A fresh read of the source table.
        name: The summary's name, unique within the source table.
        transform: Computes the summary. Must preserve the partition columns and never combine
            rows from different partitions.
        gather: Rebalance before writing. Not needed if `transform` does not shuffle; see `Table`.
    """
    summary = Table(
        table.spark, f"{table.path}{SUMMARIES_SUFFIX}/{name}", table.partition_by
    )
    manifest_path = f"{summary.path}.json"
    current = _compute_partition_fingerprints(table, rows)
    previous = json.loads(files.read_line(table.spark, manifest_path) or "{}")
    changed_partitions = {
        partition for partition, _ in current.items() ^ previous.items()
    }
    summary_df = transform(rows)
    if changed_partitions:
        if changed_partitions >= current.keys():
            summary.replace(summary_df, gather)
        else:
            refreshed_df = transform(
                rows.filter(table.in_partitions(changed_partitions))
            )
            summary.edit(
                changed_partitions, lambda stale_df: stale_df.limit(0), refreshed_df
            )
        files.write_line(table.spark, manifest_path, json.dumps(current))
    return summary.read(summary_df.schema)


def id_index(events: Table) -> DataFrame:
    """Return each stored event's partition columns and 8-byte hashes of its `INDEXED_IDS`."""
    schema = record(
        **dict.fromkeys(INDEXED_IDS, TEXT), **dict.fromkeys(events.partition_by, INT)
    )
    hash_columns = {name: xxhash64(name) for name in INDEXED_IDS}
    events_df = events.read(schema)
    return summary_of(
        events, events_df, "ids", lambda df: df.withColumns(hash_columns), gather=False
    )


def days_holding(events: Table, lookup_df: DataFrame, column: str) -> set[str]:
    """Return the partitions that may contain any `lookup_df` value of an indexed id column.

    Hash collisions can cause false positives, but there are no false negatives.
    """
    hashes_df = lookup_df.select(xxhash64(column).alias(column))
    return events.partitions_of(id_index(events).join(hashes_df, column, "left_semi"))


def _compute_partition_fingerprints(table: Table, rows: DataFrame) -> dict[str, str]:
    digests = defaultdict(hashlib.sha256)
    for path in sorted(rows.inputFiles()):
        *partition_dirs, file_name = unquote(path).split("/")[
            -len(table.partition_by) - 1 :
        ]
        digests["/".join(partition_dirs)].update(file_name.encode())
    return {partition: digest.hexdigest() for partition, digest in digests.items()}
