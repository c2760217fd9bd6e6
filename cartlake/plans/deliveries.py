"""Incremental loading of numbered deliveries into lean Silver.

Deliveries may contain late, duplicate and corrected events. *Appending* keeps the first version of
each event. *Merging* gives the same result as a full reload of all deliveries so far, and reports
which sessions and hours need to be refreshed.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    when,
)

from cartlake.functions.times import as_utc, calendar_columns, epoch_day, partition_date
from cartlake.marts.hourly import lean_hourly_metrics
from cartlake.operators.events import (
    INGESTION_TIME_COLUMN,
    lean_events,
    build_lean_event_versions,
)
from cartlake.operators.sessions import SESSION_KEY, lean_sessions
from cartlake.operators.top import greatest_per_key
from cartlake.plans.merge import EVENT_KEY, merge_events
from cartlake.sources import files
from cartlake.sources.lake import Lake
from cartlake.sources.summaries import days_holding
from cartlake.sources.table import Table
from cartlake.sources.workspace import snapshots


@dataclass(frozen=True)
class MergedDelivery:
    """The result of merging a delivery, valid until the next merge.

    Attributes:
        table: The target events table.
        events: All stored events.
        changes: Session key and timestamp of the versions that the delivery wrote (`is_current`)
            and of the versions they replaced. Both are read from the table, so a run interrupted
            before refreshing its summaries finds the same changes on retry.
    """

    table: Table
    events: DataFrame
    changes: DataFrame

    def events_on(self, epoch_days: Collection[int]) -> DataFrame:
        """Return the stored events for the given epoch days, pruning all other partitions."""
        return self.events.filter(epoch_day(partition_date()).isin(list(epoch_days)))


def split_by_ingestion_time(
    raw_df: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split raw rows into deliveries numbered from 1, using cutoffs as exclusive upper bounds."""
    ingestion_time = col(INGESTION_TIME_COLUMN)
    for delivery_no, cutoff in enumerate(cutoffs, start=1):
        yield delivery_no, raw_df.filter(ingestion_time < as_utc(cutoff))
        raw_df = raw_df.filter(ingestion_time >= as_utc(cutoff))
    yield len(cutoffs) + 1, raw_df


def append_load(events_table: Table, raw_df: DataFrame, load_no: int) -> None:
    """Append events not yet in Silver, tagged with `load_no`. Existing rows are never updated."""
    incoming_df = lean_events(raw_df).withColumn("load_no", lit(load_no))
    events_table.append_missing(incoming_df, EVENT_KEY, days_holding)


def append_pending_loads(lake: Lake, loads: Sequence[DataFrame]) -> None:
    """Append the loads, numbered from 1, that come after the last checkpointed load.

    Loads may overlap. A load interrupted between the write and the checkpoint is safely retried.
    """
    checkpoint_path = f"{lake.state}/last_load.txt"
    last_load_no = int(files.read_line(lake.spark, checkpoint_path) or 0)
    for load_no, raw_df in enumerate(loads[last_load_no:], start=last_load_no + 1):
        append_load(lake.silver_events, raw_df, load_no)
        files.write_line(lake.spark, checkpoint_path, str(load_no))


def merge_delivery(
    events_table: Table, raw_df: DataFrame, delivery_no: int, through: str | None = None
) -> MergedDelivery:
    """Merge one delivery of raw events. If `through` is set, keep only the fields up to that one.

    Each stored event records the delivery it first appeared in (`first_delivery`), the delivery of
    its current version (`winning_delivery`), and the session key and timestamp of its previous
    version (`replaced`).
    """
    versions_df, tie_breakers = build_lean_event_versions(raw_df, through)
    incoming_df = versions_df.withColumns(
        {
            "first_delivery": lit(None).cast("int"),
            "winning_delivery": lit(delivery_no),
            "replaced": when(lit(False), _time_and_session_key()),
        }
    )
    in_changed_days = merge_events(
        events_table, incoming_df, tie_breakers, _inherit_first_delivery
    )

    stored_df = events_table.read(incoming_df.schema)
    exploded_keys = posexplode(
        array_compact(array(_time_and_session_key(), "replaced"))
    )
    upserted_df = stored_df.filter(
        in_changed_days & (col("winning_delivery") == delivery_no)
    )
    version_keys_df = upserted_df.select(exploded_keys.alias("age", "place"))
    changes_df = version_keys_df.select(
        "place.*", (col("age") == 0).alias("is_current")
    )
    return MergedDelivery(events_table, stored_df, changes_df)


def refresh_sessions(table: Table, merge_result: MergedDelivery) -> DataFrame:
    """Insert, update or delete the lean sessions affected by a delivery, and return the table.

    The ID index limits the scan to the daily partitions that contain those sessions, even when
    clock skew makes a session span decades.
    """
    all_sessions_df = lean_sessions(merge_result.events)
    key_cols = list(SESSION_KEY)
    table.recover()
    if not table.exists():
        return table.replace(all_sessions_df)
    with snapshots(table.spark) as snapshot:
        affected_keys_df = snapshot(merge_result.changes.select(*key_cols).distinct())
        partitions = days_holding(merge_result.table, affected_keys_df, "session_id")
        pruned_events_df = merge_result.events.filter(
            merge_result.table.in_partitions(partitions)
        )
        table.upsert(
            lean_sessions(
                pruned_events_df.join(affected_keys_df, key_cols, "left_semi")
            ),
            key_cols,
            affected_keys_df,
        )
    return table.read(all_sessions_df.schema)


def refresh_hours(table: Table, merge_result: MergedDelivery) -> DataFrame:
    """Recompute lean hourly metrics for the days affected by a delivery, and return the table.

    Distinct counts are not additive, so the affected days are rescanned. No other days are read.
    """
    table.recover()
    if not table.exists():
        return table.replace(lean_hourly_metrics(merge_result.events))
    date_cols = calendar_columns("event_timestamp", ("event_date", *table.partition_by))
    with snapshots(table.spark) as snapshot:
        affected_dates_df = snapshot(
            merge_result.changes.withColumns(date_cols).select(*date_cols).distinct()
        )
        epoch_days = [
            day
            for (day,) in affected_dates_df.select(epoch_day("event_date")).collect()
        ]
        hourly_df = lean_hourly_metrics(merge_result.events_on(epoch_days))
        table.upsert(hourly_df, list(date_cols), affected_dates_df)
    return table.read(hourly_df.schema)


def _inherit_first_delivery(winners: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Carry `first_delivery` over from each stored row to the incoming row that replaces it."""
    previous_df = existing_df.select(
        *EVENT_KEY, "first_delivery", _time_and_session_key()
    ).toDF(*EVENT_KEY, "earlier_delivery", "earlier_place")
    # Deduplicate, since an interrupted merge may have left an event in two daily partitions.
    latest_df = greatest_per_key(previous_df, EVENT_KEY, ["earlier_place"])
    joined_df = winners.join(latest_df, EVENT_KEY, "left")
    return joined_df.withColumns(
        {
            "first_delivery": coalesce("earlier_delivery", "winning_delivery"),
            "replaced": col("earlier_place"),
        }
    ).select(*winners.columns)


def _time_and_session_key() -> Column:
    return struct("event_timestamp", *SESSION_KEY)
