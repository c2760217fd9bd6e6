"""Load Bronze events into the Silver event and session tables."""

import logging
import time
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    least,
    lit,
    xxhash64,
)

from cartlake.functions.times import DAY_PARTITION_COLUMNS
from cartlake.operators import events, sessions, validation
from cartlake.operators.decoding import decode_events_lenient
from cartlake.operators.events import INCREMENT_COLUMN, PROCESSING_TIME_COLUMN
from cartlake.operators.sieve import (
    build_bloom_filter,
    build_duplicate_key_bloom_filter,
    split_by_bloom_filter,
)
from cartlake.operators.validation import ValidationRules, with_event_time
from cartlake.plans.merge import require_compatible_schema
from cartlake.plans.periods import FULL_LOAD, ONE_DAY, LoadSettings
from cartlake.sources import files
from cartlake.sources.lake import Lake
from cartlake.sources.local import create_empty_df, create_small_df
from cartlake.sources.summaries import days_holding
from cartlake.sources.table import Table, filter_by_keys
from cartlake.sources.workspace import Snapshot, snapshots

log = logging.getLogger(__name__)

METADATA_COLUMNS = (PROCESSING_TIME_COLUMN, INCREMENT_COLUMN)


@dataclass(frozen=True)
class SilverVariant:
    """Validation rules, transformations and keys for Silver. Each lake uses a single variant.

    For variants with an event id, `enrich` is the step that `events` applies after deduplication.
    """

    validation: ValidationRules
    events: Callable[[DataFrame], DataFrame]
    event_key: tuple[str, ...]
    sessions: Callable[[DataFrame], DataFrame]
    session_key: tuple[str, ...]
    enrich: Callable[[DataFrame], DataFrame] | None = None


LEAN = SilverVariant(
    validation.LEAN_VALIDATION,
    events.lean_events,
    ("event_id",),
    sessions.lean_sessions,
    sessions.SESSION_KEY,
    events.enrich_lean,
)
WIDE = SilverVariant(
    validation.WIDE_VALIDATION,
    events.wide_events,
    ("event_id",),
    sessions.wide_sessions,
    sessions.WIDE_SESSION_KEY,
    events.enrich_wide,
)
BATCH = SilverVariant(
    validation.BATCH_VALIDATION,
    events.batch_events,
    ("session_id", "user_id", "event_timestamp", "action"),
    sessions.batch_sessions,
    sessions.SESSION_KEY,
)


@dataclass(frozen=True)
class LoadStatistics:
    """Counts of the rows read, removed and written at each stage of a load."""

    bronze_count: int
    cleaned_count: int
    invalid_removed: int
    silver_count: int
    repeats_removed: int
    sessions_count: int
    max_event_date: date | None
    processing_time_sec: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a single-row DataFrame."""
        return create_small_df(
            spark,
            [astuple(self)],
            "bronze_count long, cleaned_count long, invalid_removed long, silver_count long,"
            "repeats_removed long, sessions_count long, max_event_date date,"
            "processing_time_sec double",
        )


class SilverLoad:
    """A single run of the Silver loader.

    Every step is idempotent and progress is saved last, so a run that fails at any step can be
    retried from the start. Stored events are tagged with their `increment` number, which advances
    only when a run completes, so a retry can still identify the rows added by earlier attempts.
    """

    def __init__(
        self,
        lake: Lake,
        bronze_df: DataFrame,
        edition: SilverVariant,
        settings: LoadSettings = FULL_LOAD,
    ) -> None:
        self._started = time.monotonic()
        self.lake = lake
        self.edition = edition
        self.settings = settings
        self.progress_before = lake.progress.read()
        self.mode, self.period = settings.resolve(self.progress_before)
        self._raw = self.period.of(bronze_df)
        self._counter = f"{lake.state}/last_increment.txt"
        self.increment = int(files.read_line(lake.spark, self._counter) or 0) + 1
        self._stamps = dict(
            zip(METADATA_COLUMNS, (current_timestamp(), lit(self.increment)))
        )
        self._built = edition.events(self._raw).withColumns(self._stamps)
        # Keys of sessions with deleted events, recorded before the delete and kept until recomputed.
        self._bereft = Table(lake.spark, f"{lake.state}/sessions_to_recompute")

    @cached_property
    def has_input(self) -> bool:
        """Whether the period contains a valid Bronze row. The scan stops at the first match."""
        return not self.edition.validation.accepted(self._raw).isEmpty()

    def run(self, with_sessions: bool = True) -> "SilverLoad":
        """Write events, sessions and progress. Nothing is written if there is no valid input."""
        if not self.has_input:
            log.info("Nothing to load in %s mode", self.mode)
            return self
        self.store_events()
        if with_sessions:
            self.store_sessions()
        self.save_progress()
        return self

    def store_events(self) -> None:
        """Overwrite the table or the period, or else append the events not yet in the table."""
        table = self.lake.silver_events
        if not self._replaces_everything:
            require_compatible_schema(table, self._built.columns)
        with snapshots(table.spark) as snapshot:
            events_df, needs_repartition = self._build_events(snapshot)
            if self._replaces_everything:
                table.replace(events_df, needs_repartition)
            elif self._replaces_period:
                events_df = snapshot(events_df)
                for replica in table.copies():
                    self._replace_period(replica, events_df)
            else:
                table.append_missing(
                    events_df, self.edition.event_key, days_holding, needs_repartition
                )

    def store_sessions(self) -> None:
        """Append new sessions and recompute those with added or deleted events."""
        table = self.lake.silver_sessions
        session_key = self.edition.session_key
        table.recover()
        events_df = self.all_events()
        if self._replaces_everything:
            table.replace(self.edition.sessions(events_df))
            return
        if not any(replica.exists() for replica in table.copies()):
            table.append(self.edition.sessions(events_df))
            return
        with snapshots(table.spark) as snapshot:
            period_keys_df = self.period.of(events_df).select(*session_key)
            affected_keys_df = snapshot(
                period_keys_df.union(
                    self._bereft.read(period_keys_df.schema)
                ).distinct()
            )
            partitions = days_holding(
                self.lake.silver_events, affected_keys_df, "session_id"
            )
            pruned_df = events_df.filter(
                self.lake.silver_events.in_partitions(partitions)
            )
            candidates_df, _ = split_by_bloom_filter(
                pruned_df,
                xxhash64(*session_key),
                build_bloom_filter(affected_keys_df, xxhash64(*session_key)),
            )
            recomputed_df = filter_by_keys(
                self.edition.sessions(candidates_df),
                affected_keys_df,
                session_key,
                "left_semi",
            )
            table.upsert(recomputed_df, session_key, affected_keys_df)

    def save_progress(self) -> None:
        """Commit the increment and, except on full loads, update the high-water mark."""
        if self._bereft.exists():
            self._bereft.replace(self._built.select(*self.edition.session_key).limit(0))
        files.write_line(self.lake.spark, self._counter, str(self.increment))
        if self.mode == "full":
            return
        _, high_water_mark = self._extent
        if high_water_mark is None:
            return
        if self.settings.cap_progress:
            high_water_mark = min(high_water_mark, self.settings.today() - ONE_DAY)
        self.lake.progress.save(high_water_mark)

    def all_events(self) -> DataFrame:
        """Read the entire Silver event table, without the load metadata columns."""
        return self.lake.silver_events.read(self._built.schema).drop(*METADATA_COLUMNS)

    def all_sessions(self) -> DataFrame:
        """Read the entire Silver session table."""
        table = self.lake.silver_sessions
        return table.read(
            None if table.exists() else self.edition.sessions(self._built).schema
        )

    def events(self) -> DataFrame:
        """Return the stored events in this run's period."""
        return self._stored_period().drop(*METADATA_COLUMNS)

    def added(self) -> DataFrame:
        """Return the events written by this run, including those from earlier failed attempts."""
        return (
            self._stored_period()
            .filter(col(INCREMENT_COLUMN) == self.increment)
            .drop(*METADATA_COLUMNS)
        )

    def report(self) -> LoadStatistics:
        """Compute and log statistics for the completed run.

        This rescans the key columns. Counters updated during the load would avoid the scan, but
        they double-count rows when tasks are retried after an executor is lost.
        """
        is_valid = self.edition.validation.passes()
        bronze_count, valid_count = (
            with_event_time(self._raw).agg(count("*"), count_if(is_valid)).first()
        )
        silver_count, max_event_date = self._extent
        statistics = LoadStatistics(
            bronze_count=bronze_count,
            cleaned_count=valid_count,
            invalid_removed=bronze_count - valid_count,
            silver_count=silver_count,
            repeats_removed=valid_count - silver_count,
            sessions_count=self.lake.silver_sessions.count(),
            max_event_date=max_event_date,
            processing_time_sec=time.monotonic() - self._started,
        )
        log.info("Loaded Silver in %s mode: %s", self.mode, statistics)
        return statistics

    def _build_events(self, snapshot: Snapshot) -> tuple[DataFrame, bool]:
        """Return the period's events and whether they still need repartitioning by day.

        Unique ids need no deduplication, so only rows with possibly duplicated ids are ranked. If
        the Bronze table is partitioned by day, no other rows are shuffled.
        """
        variant = self.edition
        if variant.enrich is None:
            return self._built, True
        id_hash = xxhash64(*variant.event_key)
        maybe_duplicate_df, unique_df = split_by_bloom_filter(
            self._raw,
            id_hash,
            snapshot(build_duplicate_key_bloom_filter(self._raw, id_hash)),
        )
        enriched_unique_df = variant.enrich(
            events.select_valid_versions(unique_df, variant.validation)
        )
        deduplicated_df = variant.events(maybe_duplicate_df)
        if is_day_partitioned := set(DAY_PARTITION_COLUMNS) <= set(self._raw.columns):
            deduplicated_df = self.lake.silver_events.gathered(deduplicated_df)
        return (
            enriched_unique_df.unionByName(deduplicated_df).withColumns(self._stamps),
            not is_day_partitioned,
        )

    def _stored_period(self) -> DataFrame:
        if not self.has_input:
            return create_empty_df(self.lake.spark, self._built.schema)
        return self.period.of(self.lake.silver_events.read(self._built.schema))

    def _replace_period(self, table: Table, events_df: DataFrame) -> None:
        """Overwrite the period with `events_df` and delete rows with the same keys outside it."""
        event_key = self.edition.event_key
        stored_df = table.read(events_df.schema)
        outside_period = ~self.period.covers(stored_df)
        candidates_df = stored_df.filter(
            outside_period
            & table.in_partitions(days_holding(table, events_df, event_key[0]))
        )
        stale_df = self.period.of(stored_df).union(
            filter_by_keys(candidates_df, events_df, event_key, "left_semi")
        )
        self._bereft.append(stale_df.select(*self.edition.session_key).distinct())
        table.edit(
            table.partitions_of(stale_df),
            lambda df: filter_by_keys(
                df.filter(outside_period), events_df, event_key, "left_anti"
            ),
            events_df,
        )

    @property
    def _replaces_period(self) -> bool:
        return self.mode == "today" or self.settings.replace

    @cached_property
    def _replaces_everything(self) -> bool:
        """Whether this run overwrites every stored event, so existing rows can be ignored."""
        self.lake.silver_events.recover()
        if self.mode == "full" or not self._replaces_period:
            return self.mode == "full"
        stored_df = self.all_events()
        return stored_df.filter(~self.period.covers(stored_df)).isEmpty()

    @cached_property
    def _extent(self) -> tuple[int, date | None]:
        """The period's stored event count and latest event date, capped at `date.max`."""
        max_event_date = F.max(least("event_date", lit(date.max)))
        return tuple(self.events().agg(count("*"), max_event_date).first())


def clean_json_files(path: str, target: Table) -> DataFrame:
    """Overwrite a table with typed, valid, deduplicated events from loosely typed JSON Lines files.

    Corrupt lines, test events and unknown fields are dropped. Quoted numbers are parsed as numbers.
    """
    lines_df = target.spark.read.text(path).select("value")
    clean_df = target.replace(
        events.clean_and_deduplicate_events(decode_events_lenient(lines_df))
    )
    input_count = lines_df.count()
    output_count = clean_df.count()
    log.info(
        "Removed %d of %d lines as corrupt, invalid or repeated",
        input_count - output_count,
        input_count,
    )
    return clean_df
