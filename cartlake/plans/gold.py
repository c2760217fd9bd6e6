"""Gold mart definitions and the job that builds and publishes them."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from cartlake.functions.times import MONTH_PARTITION_COLUMNS, as_utc
from cartlake.marts import audience, conversion, hourly, products, rfm, users
from cartlake.marts.hourly import EVENT_MONTH_COLUMNS
from cartlake.operators.events import INCREMENT_COLUMN
from cartlake.operators.sessions import lean_sessions
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
METADATA_COLUMNS = ("generated_at", INCREMENT_COLUMN)


@dataclass(frozen=True)
class MartInputs:
    """Input DataFrames and parameters for building marts.

    Attributes:
        events: Silver events.
        sessions: Silver sessions. If `None`, marts that require them are skipped.
        catalog: The product dimension, required by the batch product mart.
        profiles: The user dimension, optional for the batch user segments mart.
        today: The reference date for recency calculations.
        best_is_four: Whether 4 is the best RFM score; see `marts.rfm`.
        increment: The increment number, if `events` contains only that increment's new events.
    """

    events: DataFrame
    sessions: DataFrame | None = None
    catalog: DataFrame | None = None
    profiles: DataFrame | None = None
    today: date = field(default_factory=lambda: as_utc().date())
    best_is_four: bool = True
    increment: int | None = None


@dataclass(frozen=True)
class Mart:
    """Defines how a Gold table is built, partitioned and displayed.

    Attributes:
        name: The table's directory name under `gold`.
        build: Builds the mart's DataFrame.
        partition_by: The partition columns.
        needs_sessions: Whether `build` requires the Silver sessions.
        stamped: Whether to add metadata columns for the generation time and increment number.
        preview: Selects the rows to display each time the mart is published.
        summary: Builds a short report to display at the end of a job.
    """

    name: str
    build: Callable[[MartInputs], DataFrame]
    partition_by: tuple[str, ...] = ()
    needs_sessions: bool = False
    stamped: bool = False
    preview: Callable[[DataFrame], DataFrame] | None = None
    summary: Callable[[DataFrame], DataFrame] | None = None


def _make_sorted_preview(
    *columns: str, ascending: bool = True
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.orderBy(*columns, ascending=ascending).limit(PREVIEW_ROWS)


def _build_lean_user_activity(inputs: MartInputs) -> DataFrame:
    """Build user activity, reusing stored sessions when available to avoid scanning the events."""
    sessions_df = (
        lean_sessions(inputs.events) if inputs.sessions is None else inputs.sessions
    )
    return users.lean_user_activity(sessions_df)


def _index_by_name(*marts: Mart) -> dict[str, Mart]:
    return {mart.name: mart for mart in marts}


LEAN_MARTS = _index_by_name(
    Mart(
        "hourly_metrics",
        lambda inputs: hourly.lean_hourly_metrics(inputs.events),
        EVENT_MONTH_COLUMNS,
    ),
    Mart("user_activity", _build_lean_user_activity),
    Mart(
        "product_analytics",
        lambda inputs: products.lean_product_analytics(inputs.events),
    ),
    Mart(
        "session_analytics",
        lambda inputs: conversion.lean_session_analytics(inputs.sessions),
        MONTH_PARTITION_COLUMNS,
        needs_sessions=True,
    ),
)

WIDE_MARTS = _index_by_name(
    Mart(
        "hourly_metrics",
        lambda inputs: hourly.wide_hourly_metrics(inputs.events),
        EVENT_MONTH_COLUMNS,
        stamped=True,
        preview=_make_sorted_preview("event_date", "event_hour"),
    ),
    Mart(
        "user_activity",
        lambda inputs: rfm.wide_user_rfm(
            users.wide_user_activity(inputs.events), inputs.today, inputs.best_is_four
        ),
        stamped=True,
        summary=lambda df: rfm.segment_shares(df, "rfm_segment"),
    ),
    Mart(
        "product_analytics",
        lambda inputs: products.wide_product_analytics(inputs.events),
        stamped=True,
        preview=_make_sorted_preview("interest_score", ascending=False),
    ),
    Mart(
        "geo_analytics",
        lambda inputs: audience.geo_analytics(inputs.events),
        stamped=True,
        summary=audience.largest_countries,
    ),
    Mart(
        "device_analytics",
        lambda inputs: audience.device_analytics(inputs.events),
        stamped=True,
        summary=audience.device_rollup,
    ),
    Mart(
        "session_analytics",
        lambda inputs: conversion.wide_session_analytics(inputs.sessions),
        MONTH_PARTITION_COLUMNS,
        needs_sessions=True,
        stamped=True,
        preview=_make_sorted_preview("session_date", ascending=False),
    ),
    Mart(
        "conversion_funnel",
        lambda inputs: conversion.conversion_funnel(inputs.events),
        MONTH_PARTITION_COLUMNS,
        stamped=True,
        summary=conversion.funnel_overview,
    ),
)

BATCH_MARTS = _index_by_name(
    Mart(
        "hourly_metrics",
        lambda inputs: hourly.batch_hourly_metrics(inputs.events),
        MONTH_PARTITION_COLUMNS,
        preview=_make_sorted_preview("year", "month", "day", "event_hour"),
    ),
    Mart(
        "product_analytics",
        lambda inputs: products.batch_product_analytics(inputs.events, inputs.catalog),
        preview=products.most_popular,
    ),
    Mart(
        "user_segments",
        lambda inputs: rfm.batch_user_segments(
            inputs.sessions, inputs.today, inputs.profiles, inputs.best_is_four
        ),
        needs_sessions=True,
        preview=rfm.segment_shares,
    ),
)


def publish(lake: Lake, mart: Mart, inputs: MartInputs) -> DataFrame:
    """Build a mart, write it under every root and return the stored rows without metadata columns.

    For event marts with metadata columns, an increment is upserted by increment number, replacing
    rows from any earlier attempt. In all other cases the table is overwritten, since an increment
    may change earlier sessions.
    """
    table = lake.gold(mart.name, mart.partition_by)
    mart_df = mart.build(inputs)
    increment = inputs.increment if mart.stamped and not mart.needs_sessions else None
    if mart.stamped:
        metadata_values = current_timestamp(), lit(increment).cast("int")
        mart_df = mart_df.withColumns(dict(zip(METADATA_COLUMNS, metadata_values)))
    if increment is not None:
        table.upsert(mart_df, [INCREMENT_COLUMN])
        stored_df = table.read(mart_df.schema).drop(*METADATA_COLUMNS)
    else:
        stored_df = table.replace(mart_df).drop(*METADATA_COLUMNS)
    if mart.preview is not None:
        mart.preview(stored_df).show()
    return stored_df


def publish_all(
    lake: Lake, marts: Iterable[Mart], inputs: MartInputs
) -> dict[str, DataFrame]:
    """Publish marts concurrently, skipping with a warning any whose required sessions are missing."""
    buildable_marts = []
    for mart in marts:
        if mart.needs_sessions and inputs.sessions is None:
            log.warning("There are no Silver sessions; skipping the %s mart", mart.name)
        else:
            buildable_marts.append(mart)
    stored_dfs = run_concurrently(
        lake.spark, lambda mart: publish(lake, mart, inputs), buildable_marts
    )
    return {mart.name: df for mart, df in zip(buildable_marts, stored_dfs)}


def report(mart: Mart, stored_df: DataFrame) -> None:
    """Log the row count of a published mart and show its summary, if it has one."""
    log.info("The %s mart holds %d rows", mart.name, stored_df.count())
    if mart.summary is not None:
        mart.summary(stored_df).show()


@dataclass(frozen=True)
class StoredSilver:
    """Silver DataFrames and the lake root they were read from."""

    root: str
    events: DataFrame
    sessions: DataFrame | None


def find_silver(lake: Lake) -> StoredSilver:
    """Read Silver from the first root that has events, including that root's sessions if present."""
    for root in lake.roots:
        candidate_lake = Lake(lake.spark, root)
        if candidate_lake.silver_events.exists():
            sessions_df = (
                candidate_lake.silver_sessions.read()
                if candidate_lake.silver_sessions.exists()
                else None
            )
            return StoredSilver(root, candidate_lake.silver_events.read(), sessions_df)
        log.warning("There are no Silver events under %s", root)
    raise FileNotFoundError(f"No Silver events under any of: {', '.join(lake.roots)}")
