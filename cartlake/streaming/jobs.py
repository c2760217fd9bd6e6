"""Registry of streaming jobs by name, all started from the same topics and settings."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from cartlake.sources.topics import Topic
from cartlake.streaming import checkouts, ingest, realtime
from cartlake.streaming.intake import read_topic
from cartlake.streaming.supervisor import Streams
from cartlake.streaming.windows import (
    EVENT_TIMING,
    MAX_CLOCK_LEAD,
    METRIC_TIMING,
    Timing,
)


@dataclass(frozen=True)
class Topics:
    """The source topics for the streaming jobs."""

    events: Topic
    orders: Topic
    metrics: Topic


@dataclass(frozen=True)
class StreamSettings:
    """Settings shared by all streaming jobs.

    Attributes:
        batch_limit: The maximum number of messages per micro-batch and topic. Overrides each
            job's default.
        rows_per_file: Size Bronze event files by row count instead of bytes.
        max_clock_lead: The maximum clock skew. Watermarked windows quarantine messages whose event
            time is further than this ahead of their arrival time. `None` disables the check.
    """

    batch_limit: int | None = None
    rows_per_file: int | None = None
    max_clock_lead: timedelta | None = MAX_CLOCK_LEAD

    @property
    def landing_limit(self) -> int:
        """The batch limit for ingestion streams."""
        return self.batch_limit or ingest.BATCH_LIMIT

    @property
    def window_limit(self) -> int:
        """The batch limit for windowed aggregation streams."""
        return self.batch_limit or realtime.BATCH_LIMIT

    def guarded(self, timing: Timing) -> Timing:
        """Return a copy of `timing` with the configured clock skew limit."""
        return replace(timing, max_clock_lead=self.max_clock_lead)


def _events(streams: Streams, topics: Topics, settings: StreamSettings) -> None:
    ingest.land_events(
        streams,
        topics.events,
        batch_limit=settings.landing_limit,
        rows_per_file=settings.rows_per_file,
    )


def _start_orders(streams: Streams, topics: Topics, settings: StreamSettings) -> None:
    ingest.land_orders(streams, topics.orders, batch_limit=settings.landing_limit)


def _start_metrics(streams: Streams, topics: Topics, settings: StreamSettings) -> None:
    ingest.land_metrics(streams, topics.metrics, batch_limit=settings.landing_limit)


def _start_archive(streams: Streams, topics: Topics, settings: StreamSettings) -> None:
    ingest.archive_json(streams, topics.events, batch_limit=settings.batch_limit)


def _start_silver(streams: Streams, topics: Topics, settings: StreamSettings) -> None:
    ingest.stream_events_to_silver(
        streams, topics.events, batch_limit=settings.landing_limit
    )


def _start_metric_windows(
    streams: Streams, topics: Topics, settings: StreamSettings
) -> None:
    messages_df = realtime.read_windowing_input(
        streams, topics.metrics, "metric_windows", settings.batch_limit
    )
    realtime.store_event_type_windows(
        streams, messages_df, settings.guarded(METRIC_TIMING)
    )


def _start_metric_totals(
    streams: Streams, topics: Topics, settings: StreamSettings
) -> None:
    messages_df = read_topic(
        streams, topics.metrics, "metric_windows", settings.batch_limit
    )
    realtime.track_event_type_windows(streams, messages_df)


def _start_minute_activity(
    streams: Streams, topics: Topics, settings: StreamSettings
) -> None:
    messages_df = realtime.read_windowing_input(
        streams, topics.events, "event_windows", settings.window_limit
    )
    realtime.store_minute_activity(streams, messages_df, settings.guarded(EVENT_TIMING))
    realtime.track_minute_activity(streams, messages_df, settings.guarded(EVENT_TIMING))


def _start_live_metrics(
    streams: Streams, topics: Topics, settings: StreamSettings
) -> None:
    messages_df = realtime.read_windowing_input(
        streams, topics.events, "event_windows", settings.window_limit
    )
    realtime.store_live_metrics(streams, messages_df, settings.guarded(EVENT_TIMING))


def _start_live_estimates(
    streams: Streams, topics: Topics, settings: StreamSettings
) -> None:
    messages_df = realtime.read_windowing_input(
        streams, topics.events, "event_windows", settings.window_limit
    )
    realtime.store_live_metrics(
        streams, messages_df, settings.guarded(EVENT_TIMING), exact=False
    )


def _start_revenue(streams: Streams, topics: Topics, settings: StreamSettings) -> None:
    realtime.track_traffic_and_revenue(
        streams, *_read_events_and_orders(streams, topics, settings)
    )


def _start_checkouts(
    streams: Streams, topics: Topics, settings: StreamSettings
) -> None:
    checkouts.track_checkouts(
        streams, *_read_events_and_orders(streams, topics, settings)
    )


def _start_suite(streams: Streams, topics: Topics, settings: StreamSettings) -> None:
    timing = settings.guarded(EVENT_TIMING)
    realtime.start_suite(
        streams, topics.events, topics.orders, settings.window_limit, timing
    )


def _read_events_and_orders(
    streams: Streams, topics: Topics, settings: StreamSettings
) -> list[DataFrame]:
    topics_by_name = {"event_windows": topics.events, "order_windows": topics.orders}
    return [
        read_topic(streams, topic, name, settings.window_limit)
        for name, topic in topics_by_name.items()
    ]


JOBS: dict[str, Callable[[Streams, Topics, StreamSettings], None]] = {
    "events": _events,
    "orders": _start_orders,
    "metrics": _start_metrics,
    "archive": _start_archive,
    "silver": _start_silver,
    "metric-windows": _start_metric_windows,
    "metric-totals": _start_metric_totals,
    "minute-activity": _start_minute_activity,
    "live-metrics": _start_live_metrics,
    "live-estimates": _start_live_estimates,
    "revenue": _start_revenue,
    "checkouts": _start_checkouts,
    "suite": _start_suite,
}
