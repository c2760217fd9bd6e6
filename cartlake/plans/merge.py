"""Upsert event versions into a table with one row per `event_id`.

A correction can move an event to any other day, so affected partitions are looked up in the id
index. Only ids with multiple versions, incoming or stored, are ranked. A partition is rewritten
only if one of its rows is superseded, and its remaining rows are copied without a shuffle.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, xxhash64

from cartlake.operators.events import (
    INCREMENT_COLUMN,
    INGESTION_TIME_COLUMN,
    PROCESSING_TIME_COLUMN,
)
from cartlake.operators.sieve import (
    build_bloom_filter,
    build_duplicate_key_bloom_filter,
    split_by_bloom_filter,
)
from cartlake.operators.top import greatest_per_key
from cartlake.sources.summaries import days_holding, id_index
from cartlake.sources.table import Table, filter_by_keys
from cartlake.sources.topics import MESSAGE_ID_COLUMNS
from cartlake.sources.workspace import snapshots

EVENT_KEY = ["event_id"]
# Ingestion metadata columns, which may differ between writers of the same Silver variant.
METADATA_COLUMNS = {
    *(INGESTION_TIME_COLUMN, PROCESSING_TIME_COLUMN, INCREMENT_COLUMN, "load_no"),
    *("received_at", *MESSAGE_ID_COLUMNS),
    *("as_sent", "first_delivery", "winning_delivery", "replaced"),
}

Annotate = Callable[[DataFrame, DataFrame], DataFrame]


def merge_events(
    events: Table,
    incoming_df: DataFrame,
    tie_breakers: Sequence[Column | str],
    annotate: Annotate = lambda upserts_df, _: upserts_df,
) -> Column:
    """Insert new events and replace superseded ones. Merging the same input again is a no-op.

    Args:
        events: The target table, partitioned by calendar fields of `event_timestamp`.
        incoming_df: Rows of the same Silver variant, any number per id. Evaluated only once.
        tie_breakers: Columns compared, highest value first, when versions share the latest event
            time. If these also tie, the stored row is kept.
        annotate: Adds metadata to the rows being upserted, given the stored rows they replace.

    Returns:
        A predicate for the partitions that contain the incoming ids after the merge.
    """
    order = ["event_timestamp", *tie_breakers]
    events.recover()
    require_compatible_schema(events, incoming_df.columns)
    with snapshots(events.spark) as snapshot:
        incoming_df = snapshot(incoming_df)
        incoming_ids_df = incoming_df.select(_event_id_hash().alias("event_id"))
        if not any(replica.exists() for replica in events.copies()):
            duplicate_filter = snapshot(
                build_duplicate_key_bloom_filter(incoming_ids_df, col("event_id"))
            )
            maybe_duplicate_df, unique_df = split_by_bloom_filter(
                incoming_df, _event_id_hash(), duplicate_filter
            )
            deduplicated_df = unique_df.unionByName(
                greatest_per_key(maybe_duplicate_df, EVENT_KEY, order)
            )
            events.append(annotate(deduplicated_df, incoming_df.limit(0)))
            return lit(True)
        for replica in events.copies():
            all_ids_df = incoming_ids_df.union(id_index(replica).select("event_id"))
            duplicate_filter = snapshot(
                build_duplicate_key_bloom_filter(all_ids_df, col("event_id"))
            )
            maybe_duplicate_df, unique_df = split_by_bloom_filter(
                incoming_df, _event_id_hash(), duplicate_filter
            )
            deduplicated_df = snapshot(
                greatest_per_key(maybe_duplicate_df, EVENT_KEY, order)
            )
            ranked_df = snapshot(rank_event_versions(replica, deduplicated_df, order))
            merged_partitions = _write_merge_result(
                replica, ranked_df, unique_df, duplicate_filter, annotate
            )
    return events.in_partitions(merged_partitions)


def require_compatible_schema(events: Table, columns: Iterable[str]) -> None:
    """Raise `ValueError` if `columns` differ from an existing table's, ignoring metadata columns."""
    if events.exists() and (
        mismatched_columns := (set(events.read().columns) ^ set(columns))
        - METADATA_COLUMNS
    ):
        column_names = ", ".join(sorted(mismatched_columns))
        raise ValueError(
            f"{events.path} holds another edition, which differs in: {column_names}"
        )


def rank_event_versions(
    events: Table, incoming_df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Return incoming rows and stored rows with matching ids, with `is_stored` and `wins` flags."""
    partition_filter = events.in_partitions(
        days_holding(events, incoming_df, "event_id")
    )
    pruned_df = events.read(incoming_df.schema).filter(partition_filter)
    candidates_df, _ = split_by_bloom_filter(
        pruned_df, _event_id_hash(), build_bloom_filter(incoming_df, _event_id_hash())
    )
    matched_df = candidates_df.join(incoming_df, EVENT_KEY, "left_semi")
    all_versions_df = incoming_df.withColumn("is_stored", lit(False)).unionByName(
        matched_df.withColumn("is_stored", lit(True))
    )
    version_window = Window.partitionBy(*EVENT_KEY).orderBy(
        *map(desc, [*order, "is_stored"])
    )
    return all_versions_df.withColumn("wins", row_number().over(version_window) == 1)


def _write_merge_result(
    events: Table,
    ranked_df: DataFrame,
    unique_df: DataFrame,
    duplicate_filter: DataFrame,
    annotate: Annotate,
) -> set[str]:
    """Upsert the top-ranked incoming rows and insert `unique_df`, the rows not in `duplicate_filter`.

    Returns the partitions of `unique_df` and of all top-ranked rows, incoming or stored.
    """
    partition_outcomes = (
        ranked_df.select(events.partition(), "is_stored", "wins").distinct().collect()
    )
    upserts_df = ranked_df.filter("wins AND NOT is_stored").drop("is_stored", "wins")
    superseded_df = ranked_df.filter("is_stored AND NOT wins")
    insert_partitions = events.partitions_of(unique_df)

    def drop_superseded(df: DataFrame) -> DataFrame:
        candidates_df, unaffected_df = split_by_bloom_filter(
            df, _event_id_hash(), duplicate_filter
        )
        retained_df = filter_by_keys(
            candidates_df,
            superseded_df,
            [*EVENT_KEY, *events.partition_by],
            "left_anti",
        )
        return unaffected_df.unionByName(events.gathered(retained_df))

    if insert_partitions or any(
        is_stored != wins for _, is_stored, wins in partition_outcomes
    ):
        events.edit(
            {
                partition
                for partition, is_stored, wins in partition_outcomes
                if is_stored and not wins
            },
            drop_superseded,
            annotate(unique_df, superseded_df.limit(0)).unionByName(
                annotate(upserts_df, superseded_df)
            ),
        )
    return insert_partitions | {
        partition for partition, _, wins in partition_outcomes if wins
    }


def _event_id_hash() -> Column:
    return xxhash64(*EVENT_KEY)
