"""Tests for streaming across micro-batches, restarts, replays, and late data."""

import json
import logging
import re
import signal
import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error

from cartlake.functions.text import encode_partition_value
from cartlake.plans.silver import LEAN, WIDE, SilverLoad
from cartlake.queries import streams as drained
from cartlake.queries import streams_sql
from cartlake.sources.topics import ArchivedTopic
from cartlake.streaming import checkouts, ingest, realtime
from cartlake.streaming.jobs import JOBS, StreamSettings, Topics
from cartlake.streaming.supervisor import STOP_SIGNALS, Streams
from cartlake.streaming.windows import Timing
from tests.awkward_rows import order_payload, metric_payload
from tests.support import (
    TOPICS,
    assert_tables_equal,
    list_data_files,
    event,
    make_df,
    parse_naive_utc,
    payload,
    run_sql,
    to_sorted_tuples,
)


def at(time_of_day: str) -> str:
    return f"2024-12-31T{time_of_day}"


def delete_last_commit(streams: Streams, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the batch was written."""
    max(Path(streams.checkpoint(stream_name), "commits").glob("[0-9]*")).unlink()


@pytest.mark.parametrize("rows_per_file", [None, 100])
def test_batch_replay_is_idempotent(lake, feed, rows_per_file):
    # The corrupt message is synthetic test data.
    for messages in (
        [payload("a", at("10:00:00"))] * 2 + ["{oops"],
        [payload("b", at("10:01:00"))],
    ):
        feed.send(*messages)
        with Streams(lake, drain=True) as streams:
            bronze_table = ingest.land_events(
                streams, feed.topic, rows_per_file=rows_per_file
            )
        delete_last_commit(streams, "bronze_events")
    actual = to_sorted_tuples(bronze_table.read(), "event_id", "day")
    assert actual == [(None, None), ("a", 31), ("a", 31), ("b", 31)]


def test_stream_enables_metrics_and_purges_old_commits(spark, lake, feed):
    for i in range(8):
        feed.send(payload(f"e{i}", at("10:00:00")))
    with Streams(lake, drain=True) as streams:
        writer = feed.topic.stream(spark, files_per_batch=1).writeStream.format("noop")
        streams.start("idle", writer, ingest.TRIGGER_SECONDS)
    commits = Path(streams.checkpoint("idle"), "commits").glob("[0-9]*")
    assert sorted(int(commit.name) for commit in commits) == [2, 3, 4, 5, 6, 7]
    assert spark.conf.get("spark.sql.streaming.metricsEnabled") == "true"


def test_file_count_scales_with_rows_per_partition(lake, feed):
    feed.send(*[payload("busy", at("10:00:00"))] * 350, payload("quiet", "2024-12-30"))
    with Streams(lake, drain=True) as streams:
        ingest.land_events(streams, feed.topic, rows_per_file=100)
    month_path = f"{lake.bronze_events.path}/year=2024/month=12"
    assert [len(list_data_files(f"{month_path}/day={day}")) for day in (30, 31)] == [
        1,
        3,
    ]


@pytest.mark.parametrize("file_sizes, limit", [([2, 2, 2], 5), ([250], 100)])
def test_batches_respect_limit_and_are_logged_once(
    lake, feed, caplog, file_sizes, limit
):
    for size in file_sizes:
        feed.send(*["{}", None] * (size // 2))
    with caplog.at_level(logging.INFO, "cartlake"), Streams(
        lake, drain=True
    ) as streams:
        bronze_table = ingest.land_events(streams, feed.topic, batch_limit=limit)
    report = streams.report().first()
    assert (report.input_rows, report.status) == (sum(file_sizes), "stopped")
    assert limit / 2 < report.largest_batch <= limit
    assert caplog.text.count("bronze_events: batch") == report.batches
    recent_df = bronze_table.read().filter(
        "ingestion_timestamp > now() - INTERVAL 1 HOUR"
    )
    assert to_sorted_tuples(recent_df, "topic_offset") == [
        (offset,) for offset in range(sum(file_sizes))
    ]


@pytest.mark.parametrize("limits", [(None, 10), (10, None)])
def test_toggling_batch_limit_on_restart_creates_no_duplicates(lake, feed, limits):
    for limit in limits:
        feed.send("{}")
        with Streams(lake, drain=True) as streams:
            bronze_table = ingest.land_events(streams, feed.topic, batch_limit=limit)
    assert to_sorted_tuples(bronze_table.read(), "topic_offset") == [(0,), (1,)]


@pytest.mark.parametrize("expiring, status", [(True, "stopped"), (False, "failed")])
def test_only_expiring_topic_tolerates_file_deleted_after_batch_planning(
    spark, lake, feed, expiring, status
):
    source_file = feed.send("{}")

    def delete_file_then_read(batch_df, _):
        source_file.unlink()
        batch_df.count()

    streams = Streams(lake, drain=True)
    topic = ArchivedTopic(str(feed.folder), expiring)
    streams.start(
        "tail", topic.stream(spark).writeStream.foreachBatch(delete_file_then_read), 1
    )
    streams.wait()
    assert to_sorted_tuples(streams.report(), "status") == [(status,)]


def test_stream_skips_backlog_and_tolerates_expired_files(spark, lake, feed):
    topic = ArchivedTopic(str(feed.folder), expiring=True)

    def run_stream():
        with Streams(lake, drain=True) as streams:
            return ingest.land_events(streams, topic, skip_backlog=True)

    feed.send(payload("history", at("09:00:00")))
    run_stream()
    feed.send(payload("expired", at("10:00:00"))).unlink()
    feed.send(payload("live", at("11:00:00")))
    bronze_df = run_stream().read()
    assert to_sorted_tuples(bronze_df, "event_id") == [("live",)]
    assert to_sorted_tuples(
        ingest.summarise_topic_coverage(topic.read(spark), bronze_df)
    ) == [(0, 2, 1, 2, 2, 1)]


def test_stream_failure_stops_other_streams(spark, lake, feed):
    feed.send("{}")
    failing_df = feed.topic.stream(spark).select(raise_error("broken").cast("int"))
    with pytest.raises(StreamingQueryException, match="broken"), Streams(
        lake
    ) as streams:
        streams.start("sound", feed.topic.stream(spark).writeStream.format("noop"), 1)
        streams.start("doomed", failing_df.writeStream.format("noop"), 1)
    statuses = to_sorted_tuples(streams.report(), "stream_name", "status")
    assert statuses == [("doomed", "failed"), ("sound", "stopped")]
    assert not spark.streams.active


def test_interrupt_during_startup_stops_all_streams(spark, lake, feed):
    with pytest.raises(KeyboardInterrupt), Streams(lake) as streams:
        streams.start("idle", feed.topic.stream(spark).writeStream.format("noop"), 1)
        raise KeyboardInterrupt
    assert not spark.streams.active


@pytest.mark.parametrize("number", STOP_SIGNALS)
def test_signal_while_waiting_stops_streams_gracefully(spark, lake, feed, number):
    original_handler = signal.getsignal(number)
    with pytest.raises(KeyboardInterrupt), Streams(lake) as streams:
        streams.start("idle", feed.topic.stream(spark).writeStream.format("noop"), 1)
        threading.Timer(1.5, signal.raise_signal, [number]).start()
    assert to_sorted_tuples(streams.report(), "status") == [("stopped",)]
    assert signal.getsignal(number) == original_handler


def test_archive_preserves_json_objects_and_quarantines_invalid_messages(lake, feed):
    # The corrupt messages are synthetic test data.
    json_objects = [{"event_id": f"e{i}", "extra": ["é\n", 1.5]} for i in range(6)]
    for messages in (
        [json.dumps(body, indent=1) for body in json_objects],
        ["{oops", None, "[1]"],
    ):
        feed.send(*messages)
        with Streams(lake, drain=True) as streams:
            ingest.archive_json(streams, feed.topic, records_per_file=2)
    file_contents = [
        Path(lake.json_archive, name).read_text()
        for name in list_data_files(lake.json_archive)
    ]
    lines = sorted(line for text in file_contents for line in text.splitlines())
    assert [json.loads(line) for line in lines] == json_objects
    quarantined = to_sorted_tuples(
        lake.quarantine(ingest.QUARANTINE_TABLE_NAME).read(),
        "topic_offset",
        "message_value",
    )
    assert quarantined == [(6, "{oops"), (7, None), (8, "[1]")]
    assert to_sorted_tuples(ingest.summarise_archive(lake)) == [
        (0, 3, 2, 3, 2, 2),
        (1, 3, 1, 3, 2, 2),
    ]


def test_silver_stream_keeps_latest_version_regardless_of_arrival_order(lake, feed):
    feed.send(
        payload("moved", "2024-12-29"), payload("kept", at("12:00:00"), action="Click")
    )
    feed.send(payload("moved", at("10:00:00")), payload("kept", at("11:00:00")), "{}")
    for _ in range(2):
        with Streams(lake, drain=True) as streams:
            silver_table = ingest.stream_events_to_silver(
                streams, feed.topic, batch_limit=1
            )
        actual = to_sorted_tuples(silver_table.read(), "event_id", "day", "action")
        assert actual == [("kept", 31, "click"), ("moved", 31, "page_view")]
        delete_last_commit(streams, "silver_events")


def test_silver_stream_preserves_existing_columns_and_rejects_incompatible_schema(
    spark, lake, feed
):
    initial_df = make_df(
        spark, [event("corrected", at("09:00:00")), event("bystander", at("09:00:00"))]
    )
    feed.send(payload("corrected", at("10:00:00")))
    SilverLoad(lake, initial_df, WIDE).store_events()
    with pytest.raises(StreamingQueryException, match="another edition"):
        with Streams(lake, drain=True) as streams:
            ingest.stream_events_to_silver(streams, feed.topic, batch_limit=None)

    SilverLoad(lake, initial_df, LEAN).store_events()
    expected = lake.silver_events.read().filter("event_id = 'bystander'").toArrow()
    with Streams(lake, drain=True) as streams:
        ingest.stream_events_to_silver(streams, feed.topic, batch_limit=None)
    updated_df = lake.silver_events.read()
    assert to_sorted_tuples(updated_df, "event_id", "event_hour") == [
        ("bystander", 9),
        ("corrected", 10),
    ]
    assert_tables_equal(
        updated_df.filter("event_id = 'bystander'").select(*expected.column_names),
        expected,
    )


def test_each_event_type_is_written_to_separate_partition(spark, lake, feed, capsys):
    event_types = [
        None,
        "",
        "click",
        "клик",
        "a/b",
        "x" * 65,
        "x" * 66,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    feed.send(
        *(metric_payload(at("10:00:00"), 1, event_type) for event_type in event_types),
        metric_payload(at("11:00:00")),
    )
    with Streams(lake, drain=True) as streams:
        closed_windows = realtime.store_event_type_windows(
            streams, feed.topic.stream(spark)
        )
    windows_df = closed_windows.table.read()
    partitions = dict(to_sorted_tuples(windows_df, "event_type", "sent_event_type"))
    assert (len(partitions), partitions[None], partitions["click"]) == (
        len(event_types),
        None,
        "click",
    )
    assert (
        windows_df.filter(
            col("event_type") == encode_partition_value(lit("клик"))
        ).count()
        == 1
    )
    assert "2024-12-31 11:00:30" in capsys.readouterr().out


def test_live_job_quarantines_future_events_and_reports_late_rows_by_default(
    lake, feed, caplog
):
    for event_time in (
        "2031-01-01",
        at("10:00:00"),
        at("10:30:00"),
        at("10:31:00"),
        at("10:00:30"),
    ):
        feed.send(payload("e", event_time))
    streams = Streams(lake, trigger_seconds=0.1, state_partitions=1)
    JOBS["minute-activity"](
        streams, Topics(*[feed.topic] * 3), StreamSettings(batch_limit=1)
    )
    try:
        deadline = time.monotonic() + 120
        while len(list_data_files(lake.segments)) < 5 and time.monotonic() < deadline:
            time.sleep(0.1)
        for query in lake.spark.streams.active * 2:
            query.processAllAvailable()
    finally:
        streams.stop()

    assert to_sorted_tuples(
        lake.quarantine(realtime.EARLY_EVENTS).read(), "topic_offset"
    ) == [(0,)]
    assert to_sorted_tuples(
        lake.gold("running_minute_activity").read(), "event_count"
    ) == [(1,), (1,), (2,)]
    closed_windows_df = (
        lake.silver("minute_activity").read().filter("processing_time IS NOT NULL")
    )
    assert to_sorted_tuples(closed_windows_df, "window_start", "event_count") == [
        (parse_naive_utc(at("10:00:00")), 1)
    ]
    assert re.search(
        r"WARNING.* minute_activity: batch \d+, 1 rows.* dropped as late", caplog.text
    )
    assert to_sorted_tuples(
        streams.report().filter("late_rows > 0"), "stream_name"
    ) == [("minute_activity",)]


def test_late_message_is_dropped_only_after_window_is_written(spark, lake, feed):
    feed.send(metric_payload(at("10:00:00"), 1), metric_payload(at("10:05:00")))
    feed.send(metric_payload(at("10:00:10"), 2))
    feed.send(metric_payload(at("10:00:20"), 4))
    with Streams(lake, drain=True) as streams:
        closed_windows = realtime.store_event_type_windows(
            streams, feed.topic.stream(spark, 1), show=False
        )
    assert to_sorted_tuples(closed_windows.read(), "window_end", "total_value") == [
        (parse_naive_utc(at("10:00:30")), 3.0)
    ]


def test_max_clock_lead_prevents_future_event_from_advancing_watermark(
    spark, lake, feed
):
    for event_time in ("2031-01-01", at("10:00:00"), at("10:00:10"), at("10:05:00")):
        feed.send(metric_payload(event_time))
    timing = Timing("1 minute", max_clock_lead=timedelta(hours=1))
    with Streams(lake, drain=True) as streams:
        messages_df = feed.topic.stream(spark, 1)
        closed_windows = realtime.store_event_type_windows(
            streams, messages_df, timing, show=False
        )
    assert to_sorted_tuples(closed_windows.read(), "total_events") == [(2,)]


def test_running_windows_are_updated_across_restarts(spark, lake, feed):
    def run_stream():
        with Streams(lake, drain=True) as streams:
            return realtime.track_event_type_windows(streams, feed.topic.stream(spark))

    feed.send(
        metric_payload(at("10:00:00"), 1, None),
        metric_payload("2025-01-01T10:00:00", 5),
    )
    run_stream()
    feed.send(metric_payload(at("10:00:29"), 2, None))
    files_before_restart = list_data_files(run_stream().table.path)
    windows = run_stream()
    assert list_data_files(windows.table.path) == files_before_restart
    assert to_sorted_tuples(windows.read(), "event_type", "avg_value") == [
        (None, 1.5),
        ("click", 5.0),
    ]


def test_unique_users_are_counted_once_across_batches(spark, lake, feed):
    feed.send(payload("a", at("10:00:01")), payload("b", at("10:00:02"), user_id=None))
    feed.send(
        payload("c", at("10:00:03"), session_id="s2"), payload("d", at("11:00:00"))
    )
    with Streams(lake, drain=True) as streams:
        closed_windows = realtime.store_minute_activity(
            streams, feed.topic.stream(spark, 1)
        )
        running_windows = realtime.track_minute_activity(
            streams, feed.topic.stream(spark, 1)
        )
    count_columns = "event_count", "unique_users", "unique_sessions"
    assert to_sorted_tuples(closed_windows.read(), *count_columns) == [(3, 1, 2)]
    assert to_sorted_tuples(running_windows.read(), *count_columns) == [
        (1, 1, 1),
        (3, 1, 2),
    ]


def test_status_update_in_later_batch_does_not_double_count_revenue(
    spark, lake, feed, order_feed
):
    feed.send(payload("a", at("10:01:59"), action="purchase"))
    order_feed.send(order_payload("o1", at("10:00:00")))
    order_feed.send(order_payload("o1", at("10:00:00"), order_status="cancelled"))
    with Streams(lake, drain=True) as streams:
        source_dfs = feed.topic.stream(spark), order_feed.topic.stream(spark, 1)
        windows = realtime.track_traffic_and_revenue(streams, *source_dfs)
    assert to_sorted_tuples(
        windows.read(), "purchases", "order_count", "net_revenue"
    ) == [(1, 1, 11.0)]


def test_late_order_updates_abandoned_checkout(spark, lake, feed, order_feed):
    def run_and_collect_outcomes():
        with Streams(lake, drain=True) as streams:
            source_dfs = feed.topic.stream(spark), order_feed.topic.stream(spark)
            checkouts_table = checkouts.track_checkouts(streams, *source_dfs)
        return to_sorted_tuples(
            checkouts_table.read(), "event_id", "order_id", "abandoned"
        )

    start_times = {"early": at("23:39:59"), "in time": at("23:40:00")}
    feed.send(
        *(
            payload(event_id, event_time, action="checkout_start")
            for event_id, event_time in start_times.items()
        )
    )
    assert run_and_collect_outcomes() == [
        ("early", None, True),
        ("in time", None, True),
    ]
    order_feed.send(order_payload("o1", "2025-01-01T00:10:00"))
    assert run_and_collect_outcomes() == [
        ("early", None, True),
        ("in time", "o1", False),
    ]


def test_sized_files_contain_every_message(spark, shop):
    daily_df = drained.events_in_sized_files(spark, shop)
    assert_tables_equal(
        daily_df.drop("file_count"), run_sql(shop, streams_sql.LANDED_PER_DAY)
    )
    assert set(to_sorted_tuples(daily_df, "file_count")) == {(1,)}


def test_every_message_is_archived_or_quarantined(spark, shop):
    summary_df = drained.json_landing(spark, shop).drop("file_count", "largest_file")
    assert_tables_equal(summary_df, run_sql(shop, streams_sql.ARCHIVED_PER_PARTITION))


def test_progress_monitor_counts_every_message(spark, shop):
    count_queries = [
        f"SELECT '{name}', count(*), 'stopped' FROM {name}" for name in TOPICS
    ]
    report = to_sorted_tuples(
        drained.progress_monitor(spark, shop), "stream_name", "input_rows", "status"
    )
    assert report == to_sorted_tuples(run_sql(shop, " UNION ALL ".join(count_queries)))
