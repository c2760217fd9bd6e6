"""End-to-end batch ETL jobs, from Bronze through Silver to Gold."""

import logging
import time
from collections.abc import Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.functions.times import DAY_PARTITION_COLUMNS, calendar_columns
from cartlake.marts import conversion, hourly, products
from cartlake.plans import bronze
from cartlake.plans.audit import BATCH_DATASETS, audit
from cartlake.plans.gold import (
    BATCH_MARTS,
    LEAN_MARTS,
    WIDE_MARTS,
    Mart,
    MartInputs,
    find_silver,
    publish,
    publish_all,
    report,
)
from cartlake.plans.periods import INCREMENTAL_LOAD, LoadSettings
from cartlake.plans.silver import BATCH, LEAN, WIDE, SilverLoad
from cartlake.schemas import SESSION_EVENT_SCHEMA
from cartlake.session import overridden, run_concurrently
from cartlake.sources.lake import Lake
from cartlake.sources.summaries import id_index, summary_of
from cartlake.sources.workspace import PARQUET_OPTIONS

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")
BRONZE_PREVIEW_ROWS = 10


def run_lean_etl(
    lake: Lake,
    bronze_format: str = "parquet",
    settings: LoadSettings = INCREMENTAL_LOAD,
) -> bool:
    """Load new Bronze rows into lean Silver and refresh the four lean marts.

    Returns whether there was any input to load. If not, nothing is written.
    """
    silver_load = SilverLoad(
        lake, bronze.read_events(lake, bronze_format), LEAN, settings
    )
    if not silver_load.has_input:
        log.info("Bronze has nothing new")
        return False
    with _log_duration("silver"):
        silver_load.store_events()
        silver_load.store_sessions()
    with _log_duration("gold"):
        publish_lean(lake, silver_load.all_events(), silver_load.all_sessions())
    silver_load.save_progress()
    return True


def publish_lean(lake: Lake, events: DataFrame, sessions: DataFrame) -> None:
    """Overwrite the four lean marts, reading events only from changed daily partitions.

    The hourly and product marts are built from stored daily summaries, and the user and session
    marts from the sessions. The ID index is refreshed concurrently so it is ready for the next load.
    """

    def build_hourly_summary(events_df: DataFrame) -> DataFrame:
        return hourly.lean_hourly_metrics(events_df).withColumns(
            calendar_columns("event_date", DAY_PARTITION_COLUMNS)
        )

    get_daily_summary = partial(summary_of, lake.silver_events, events)
    build_overrides = {
        "hourly_metrics": lambda _: get_daily_summary(
            "hours", build_hourly_summary
        ).drop(*DAY_PARTITION_COLUMNS),
        "product_analytics": lambda _: products.lean_product_analytics_from_daily(
            get_daily_summary("product_audience", products.daily_product_audience)
        ),
    }
    marts = (
        replace(mart, build=build_overrides.get(name, mart.build))
        for name, mart in LEAN_MARTS.items()
    )
    jobs = [
        partial(publish, lake, mart, MartInputs(events, sessions)) for mart in marts
    ]
    run_concurrently(
        lake.spark, lambda job: job(), [*jobs, partial(id_index, lake.silver_events)]
    )


def run_wide_etl(
    lake: Lake,
    bronze_format: str = "parquet",
    settings: LoadSettings = INCREMENTAL_LOAD,
    best_is_four: bool = True,
) -> bool:
    """Load Bronze rows into wide Silver and build the seven wide marts under every lake root.

    An incremental run aggregates only the newly added events and appends the results to the six
    event marts, tagged with its `increment_no`. Keys may therefore repeat, and distinct counts and
    RFM scores are valid only within one increment. With `settings.replace`, or in any other mode,
    these marts are rebuilt from all of Silver. The session mart always covers all stored sessions,
    but only changed months are recomputed.

    Returns whether there was any input to load.
    """
    raw_df = bronze.read_events(lake, bronze_format)
    silver_load = SilverLoad(lake, raw_df, WIDE, settings)
    if not silver_load.has_input:
        log.info("Bronze has nothing new")
        return False
    raw_df.show(BRONZE_PREVIEW_ROWS)
    with _log_duration("silver"):
        silver_load.store_events()
        with _one_row_group_per_task(lake.spark):
            silver_load.store_sessions()
        silver_load.report()

    is_append = silver_load.mode == "incremental" and not settings.replace
    inputs = MartInputs(
        silver_load.added() if is_append else silver_load.all_events(),
        silver_load.all_sessions(),
        today=settings.today(),
        best_is_four=best_is_four,
        increment=silver_load.increment if is_append else None,
    )

    def build_session_analytics(mart_inputs: MartInputs) -> DataFrame:
        summarise = conversion.wide_session_analytics
        return summary_of(lake.silver_sessions, mart_inputs.sessions, "days", summarise)

    def build_product_analytics(mart_inputs: MartInputs) -> DataFrame:
        return products.wide_product_analytics(mart_inputs.events, stored=True)

    session_mart = replace(
        WIDE_MARTS["session_analytics"], build=build_session_analytics
    )
    product_mart = replace(
        WIDE_MARTS["product_analytics"], build=build_product_analytics
    )
    marts = WIDE_MARTS | {mart.name: mart for mart in (session_mart, product_mart)}
    with _log_duration("gold"), _one_row_group_per_task(lake.spark):
        mart_dfs = publish_all(lake, marts.values(), inputs)
        run_concurrently(
            lake.spark, lambda name: report(WIDE_MARTS[name], mart_dfs[name]), mart_dfs
        )
    silver_load.save_progress()
    return True


def rebuild_gold(
    lake: Lake, marts: Mapping[str, Mart], today: date, best_is_four: bool = True
) -> tuple[str, dict[str, DataFrame]]:
    """Rebuild the lean or wide marts from stored Silver. Return the Silver root and the marts."""
    silver = find_silver(lake)
    inputs = MartInputs(
        silver.events, silver.sessions, today=today, best_is_four=best_is_four
    )
    return silver.root, publish_all(lake, marts.values(), inputs)


@dataclass(frozen=True)
class Export:
    """Data exported by the legacy shop system for a full reload."""

    event_files: str
    catalog: DataFrame
    profiles: DataFrame | None = None
    orders: DataFrame | None = None
    event_schema: StructType = field(default_factory=lambda: SESSION_EVENT_SCHEMA)


def run_batch_etl(
    lake: Lake,
    export: Export | None,
    as_of: date,
    stages: Collection[str] = STAGES,
    best_is_four: bool = True,
) -> DataFrame:
    """Overwrite Bronze, Silver and Gold from an export, and return an audit of the stored data.

    Each stage reads the previous stage's stored output, so any stage can be skipped. Only the
    Bronze stage requires the export.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown_stages))}")
    if "bronze" in stages:
        if export is None:
            raise ValueError("The bronze stage needs exported events and a catalog")
        with _log_duration("bronze"):
            _load_export(lake, export)
    silver_load = SilverLoad(
        lake, lake.bronze_events.read(bronze.EXPORTED_EVENT_SCHEMA), BATCH
    )
    if "silver" in stages:
        with _log_duration("silver"):
            silver_load.store_events()
            silver_load.store_sessions()
            silver_load.report()
    if "gold" in stages:
        inputs = MartInputs(
            silver_load.all_events(),
            silver_load.all_sessions(),
            catalog=lake.bronze_products.read(),
            profiles=lake.bronze_users.read() if lake.bronze_users.exists() else None,
            today=as_of,
            best_is_four=best_is_four,
        )
        with _log_duration("gold"):
            publish_all(lake, BATCH_MARTS.values(), inputs)
    return audit(lake, BATCH_DATASETS)


def _load_export(lake: Lake, export: Export) -> None:
    path = export.event_files
    schema = export.event_schema
    jobs = [
        lambda: bronze.load_event_files(lake.bronze_events, path, schema),
        lambda: bronze.load_dimension(lake.bronze_products, export.catalog),
    ]
    if export.profiles is not None:
        jobs.append(lambda: bronze.load_dimension(lake.bronze_users, export.profiles))
    if export.orders is not None:
        jobs.append(lambda: bronze.load_orders(lake.bronze_orders, export.orders))
    run_concurrently(lake.spark, lambda job: job(), jobs)


def _one_row_group_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the split size so each scan task reads at most one full Parquet row group.

    A smaller configured split size is left unchanged. To compute first events and product sets, a
    task sorts all of its input, which takes many times the compressed size. A row group is assigned
    to the split containing its midpoint, so a split of half the row group size never gets two.
    """
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(configured_bytes, int(PARQUET_OPTIONS["parquet.block.size"]) // 2)
    return overridden(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


@contextmanager
def _log_duration(stage: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    log.info("The %s stage took %.1f s", stage, time.monotonic() - start_time)
