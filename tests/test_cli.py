"""End-to-end tests for the CLI commands."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from cartlake import cli
from cartlake.streaming.jobs import JOBS
from tests.awkward_rows import order, order_payload, metric_payload
from tests.support import (
    list_data_files,
    event,
    messages,
    payload,
    to_sorted_tuples,
    write_tables,
)

EVENTS = [
    payload("a", "2025-01-01T10:00:00", product_id="p1", action="checkout_start"),
    payload("b", "2025-01-01T11:00:00", user_id="u2"),
]
METRICS = [metric_payload("2025-01-01T10:00:00"), metric_payload("2025-01-01T11:00:00")]
RECEIVED_AT = "2025-01-01T11:00"
# Each streaming job's output table and expected row count once the source is drained.
EXPECTED_STREAM_OUTPUTS = {
    "events": ("bronze/events", 2),
    "orders": ("bronze/orders", 1),
    "metrics": ("bronze/metrics", 2),
    "archive": ("quarantine/event_messages", 0),
    "silver": ("silver/events", 2),
    "metric-windows": ("gold/event_type_windows", 1),
    "metric-totals": ("gold/event_type_totals", 2),
    "minute-activity": ("gold/running_minute_activity", 2),
    "live-metrics": ("gold/live_metrics", 1),
    "live-estimates": ("gold/live_metrics_approx", 1),
    "revenue": ("gold/traffic_and_revenue", 3),
    "checkouts": ("gold/checkout_outcomes", 1),
    "suite": ("silver/minute_activity", 1),
}


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "source",
        user_events=[event("a", "2025-01-01", country=" valdoria")],
        product_catalog=[{"product_id": "p1", "product_name": "Lamp"}],
        user_profiles=[{"user_id": "u1"}],
        batch_orders=[order("o1")],
        event_messages=messages(EVENTS, received=RECEIVED_AT),
        order_messages=messages([order_payload("o1")]),
        metric_messages=messages(METRICS, received=RECEIVED_AT),
    )


def test_daily_ingest_compact_load_and_audit_workflow(run, source, lake, capsys):
    run("stream", "events", "--archive", source, "--root", lake.root, "--drain")
    ingested_files = list_data_files(lake.bronze_events.path)
    run(
        "compact",
        "--bronze-path",
        lake.bronze_events.path,
        "--today",
        "2025-01-02",
        "--in-place",
    )
    assert list_data_files(lake.bronze_events.path).isdisjoint(ingested_files)
    run("lean", "--root", lake.root)
    assert lake.progress.read() == date(2025, 1, 1)
    run("gold", "lean", "--root", lake.root)
    run("audit", "lean", "--root", lake.root)
    assert "|gold|user_activity|2|2|" in capsys.readouterr().out.replace(" ", "")
    run("reset", "--root", lake.root)
    assert lake.progress.read() is None


def test_cycle_populates_lake_and_erase_removes_deleted_account(run, source, lake):
    run("cycle", "--archive", source, "--root", lake.root, "--today", "2025-01-02")
    assert lake.gold("user_activity").count() == 2
    run("erase", "--root", lake.root, "--profiles", f"{source}/user_profiles.parquet")
    assert to_sorted_tuples(lake.gold("user_activity").read(), "user_id") == [("u1",)]


def test_wide_job_reads_archive_written_by_stream(run, source, lake, monkeypatch):
    monkeypatch.setenv("BRONZE_FORMAT", "json")
    run("stream", "archive", "--archive", source, "--root", lake.root, "--drain")
    run(
        "wide", "--root", lake.root, "--mode", "last_hours", "--now", "2025-01-01T11:30"
    )
    assert to_sorted_tuples(lake.gold("user_activity").read(), "user_id") == [("u2",)]


@pytest.mark.parametrize("jobs", [[job for job in JOBS if job != "suite"], ["suite"]])
def test_streaming_jobs_run_concurrently(spark, run, source, lake, jobs):
    run("stream", *jobs, "--archive", source, "--root", lake.root, "--drain")
    expected_counts = dict(EXPECTED_STREAM_OUTPUTS[job] for job in jobs)
    actual_counts = {
        name: spark.read.parquet(f"{lake.root}/{name}").count()
        for name in expected_counts
    }
    assert actual_counts == expected_counts


def test_reload_can_run_layers_separately(run, source, lake, tmp_path):
    events_path = tmp_path / "events.json"
    events_path.write_text("\n".join(EVENTS))
    catalog_path = f"{source}/product_catalog.parquet"
    orders_path = f"{source}/batch_orders.parquet"
    input_args = (
        "--events",
        events_path,
        "--catalog",
        catalog_path,
        "--orders",
        orders_path,
    )
    run("reload", "--root", lake.root, *input_args, "--no-silver", "--no-gold")
    assert (lake.bronze_orders.count(), lake.silver_events.exists()) == (1, False)
    run("reload", "--root", lake.root, "--no-bronze", "--today", "2025-01-02")
    assert to_sorted_tuples(lake.gold("product_analytics").read(), "product_name") == [
        ("Lamp",)
    ]


def test_query_writes_result_and_does_not_overwrite_existing_output(
    run, source, tmp_path
):
    output_args = "--output", tmp_path / "top", "--output-format", "json"
    run("query", "marts.top_countries", "--source", source, *output_args)
    with pytest.raises(AnalysisException, match="already exists"):
        run("query", "quality.late_arrivals", "--source", source, *output_args)
    (part_file,) = list_data_files(tmp_path / "top")
    assert (
        json.loads((tmp_path / "top" / part_file).read_text())["country"] == "Valdoria"
    )


@pytest.mark.parametrize(
    "line",
    [
        "lean xml --root lake",
        "stream events --root lake",
        "compact --bronze-path events --target-files 0",
        "compact --bronze-path events --in-place --whole",
        "compact --bronze-path events --by-size --target-files 4",
        "reset --root lake --conf nameless",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(line.split())
