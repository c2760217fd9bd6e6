"""Command-line interface. Run `python -m cartlake <command>`, or `spark-submit` with `__main__.py`."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import DAY_PARTITION_COLUMNS, as_utc
from cartlake.plans import bronze, compaction, erasure, etl
from cartlake.plans.audit import BATCH_DATASETS, LEAN_DATASETS, WIDE_DATASETS, audit
from cartlake.plans.gold import LEAN_MARTS, WIDE_MARTS
from cartlake.plans.periods import MODES, LoadSettings
from cartlake.queries import QUERY_GROUPS
from cartlake.session import create_session, configure_session
from cartlake.sources.formats import FORMATS, write_files
from cartlake.sources.lake import Lake
from cartlake.sources.raw import get_raw_topic
from cartlake.sources.table import Table
from cartlake.sources.topics import KafkaTopic, Topic
from cartlake.streaming.cycle import run_cycle
from cartlake.streaming.jobs import JOBS, StreamSettings, Topics
from cartlake.streaming.supervisor import Streams
from cartlake.streaming.windows import MAX_CLOCK_LEAD

log = logging.getLogger(__name__)

Parser = argparse.ArgumentParser
Arguments = argparse.Namespace

DATASETS_BY_EDITION = {
    "lean": LEAN_DATASETS,
    "wide": WIDE_DATASETS,
    "batch": BATCH_DATASETS,
}
MARTS_BY_EDITION = {"lean": LEAN_MARTS, "wide": WIDE_MARTS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    spark = spark or create_session(f"cartlake {args.command}", dict(args.conf))
    args.run(configure_session(spark), args)


def build_parser() -> Parser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = Parser(
        prog="cartlake", description="Jobs of a web shop's clickstream lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, option_groups in (
        ("lean", _lean, (_lake_options, _load_options)),
        ("wide", _wide, (_lake_options, _load_options, _scoring_options)),
        (
            "gold",
            _gold,
            (_lake_options, _gold_options, _date_options, _scoring_options),
        ),
        (
            "reload",
            _reload,
            (_lake_options, _export_options, _date_options, _scoring_options),
        ),
        ("stream", _stream, (_lake_options, _topic_options, _stream_options)),
        ("cycle", _cycle, (_lake_options, _topic_options, _date_options)),
        ("erase", _erase, (_lake_options, _erasure_options)),
        ("compact", _compact, (_compaction_options, _date_options)),
        ("audit", _audit, (_lake_options, _audit_options)),
        ("reset", _reset, (_lake_options,)),
        ("query", _query, (_query_options,)),
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in (*option_groups, _session_options):
            add_options(command)
    return parser


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `cartlake.queries`, keyed by name, e.g. `marts.top_products`."""
    modules = {
        group: import_module(f"cartlake.queries.{group}") for group in QUERY_GROUPS
    }
    return {
        f"{group}.{name}": function
        for group, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _lean(spark: SparkSession, args: Arguments) -> None:
    """Load new Bronze days into lean Silver, and refresh its four marts."""
    etl.run_lean_etl(_build_lake(spark, args), args.format, _build_load_settings(args))


def _wide(spark: SparkSession, args: Arguments) -> None:
    """Load Bronze into wide Silver, and build its seven marts."""
    etl.run_wide_etl(
        _build_lake(spark, args),
        args.format,
        _build_load_settings(args),
        args.best_is_four,
    )


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild only the Gold marts, from the first root that contains Silver data."""
    lake = _build_lake(spark, args)
    root, marts = etl.rebuild_gold(
        lake, MARTS_BY_EDITION[args.edition], args.today, args.best_is_four
    )
    log.info("Rebuilt %s from %s", ", ".join(marts), root)


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Replace Bronze, Silver and Gold from an export, and audit the result."""

    def read_optional_parquet(path: str | None) -> DataFrame | None:
        return spark.read.parquet(path) if path else None

    export = None
    if args.events and args.catalog:
        tables = map(read_optional_parquet, (args.catalog, args.profiles, args.orders))
        export = etl.Export(args.events, *tables)
    stages = [stage for stage in etl.STAGES if getattr(args, stage)]
    counts = etl.run_batch_etl(
        _build_lake(spark, args), export, args.today, stages, args.best_is_four
    )
    if args.audit:
        counts.show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run streaming jobs concurrently until they are interrupted or drained."""
    topic_names = args.event_topic, args.order_topic, args.metric_topic
    topics = Topics(*(_topic(args, name) for name in topic_names))
    settings = StreamSettings(args.batch_limit, args.rows_per_file, args.max_clock_lead)
    streams = Streams(
        _build_lake(spark, args), args.drain, trigger_seconds=args.trigger_seconds
    )
    with suppress(KeyboardInterrupt), streams:
        for job in args.jobs:
            JOBS[job](streams, topics, settings)
    streams.report().show()


def _cycle(spark: SparkSession, args: Arguments) -> None:
    """Ingest the event topic, compact Bronze, and merge new data into lean Silver and Gold."""
    run_cycle(
        _build_lake(spark, args),
        _topic(args, args.event_topic),
        args.today,
        args.batch_limit,
    )


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase all accounts that have no profile from the tables of a lean lake."""
    erased = erasure.erase_deleted_accounts(
        _build_lake(spark, args), spark.read.parquet(args.profiles)
    )
    log.info(
        "Deleted accounts were erased" if erased else "There was no deleted account"
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small Bronze files, writing to a staging directory by default."""
    table = Table(spark, args.bronze_path, DAY_PARTITION_COLUMNS)
    default_target_files = (
        compaction.WHOLE_TABLE_TARGET_FILES if args.whole else compaction.TARGET_FILES
    )
    target_files = None if args.by_size else args.target_files or default_target_files
    if args.whole:
        compaction.compact_full_table(table, target_files)
        return
    compact = (
        compaction.compact_in_place if args.in_place else compaction.compact_to_staging
    )
    compact(
        table, compaction.get_recent_period(args.today, args.days_back), target_files
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Show the row count of every dataset under every root."""
    lake = _build_lake(spark, args)
    for root in lake.roots:
        print(root)
        audit(lake, DATASETS_BY_EDITION[args.edition], root).show()


def _reset(spark: SparkSession, args: Arguments) -> None:
    """Clear the saved progress date so that the next incremental load starts from scratch."""
    cleared = _build_lake(spark, args).progress.reset()
    log.info("Progress was cleared" if cleared else "There was no progress to clear")


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query against a directory of raw tables."""
    result_df = get_builtin_queries()[args.name](spark, args.source)
    if args.output:
        write_files(result_df, args.output, args.output_format)
    else:
        result_df.show(truncate=False)


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.root, *args.mirror)


def _topic(args: Arguments, name: str) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, name, args.starting_offsets)
    return get_raw_topic(args.archive, name)


def _build_load_settings(args: Arguments) -> LoadSettings:
    return LoadSettings(
        args.mode,
        args.now,
        args.hours_back,
        args.lookback_days,
        args.cap_progress,
        args.replace,
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=_positive(text))


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _session_options(command: Parser) -> None:
    command.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )


def _lake_options(command: Parser) -> None:
    add = command.add_argument
    add("--root", required=True, help="the lake's folder, such as s3a://shop/lake")
    add(
        "--mirror",
        action="append",
        default=[],
        help="a further root for Silver and Gold",
    )


def _load_options(command: Parser) -> None:
    add = command.add_argument
    add(
        "format",
        nargs="?",
        choices=bronze.BRONZE_FORMATS,
        default=os.environ.get("BRONZE_FORMAT", "parquet"),
        help="the Bronze store to read (default: $BRONZE_FORMAT, else parquet)",
    )
    add(
        "--mode",
        default="incremental",
        help=f"one of {', '.join(MODES)}; any other means full",
    )
    add(
        "--now",
        type=datetime.fromisoformat,
        help="the current UTC time (default: the clock)",
    )
    add("--hours-back", type=_positive, default=1, help="the reach of mode last_hours")
    add("--lookback-days", type=_positive, default=0, help="loaded days to read again")
    add(
        "--cap-progress",
        action="store_true",
        help="save only days that have ended as progress",
    )
    add(
        "--replace",
        action="store_true",
        help="replace the loaded days and the marts; no append",
    )


def _date_options(command: Parser) -> None:
    command.add_argument(
        "--today",
        type=date.fromisoformat,
        default=as_utc().date(),
        help="default: the UTC date",
    )


def _scoring_options(command: Parser) -> None:
    command.add_argument(
        "--established-rfm",
        dest="best_is_four",
        action="store_false",
        help="score as established reports do, with the longest absent users highest on recency",
    )


def _export_options(command: Parser) -> None:
    add = command.add_argument
    add("--events", help="the exported events, as JSON lines")
    add("--catalog", help="the product catalog, as Parquet")
    add("--profiles", help="the user profiles, as Parquet (optional)")
    add("--orders", help="the exported orders, as Parquet (optional)")
    for stage in (*etl.STAGES, "audit"):
        add(
            f"--{stage}",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="default: run",
        )


def _topic_options(command: Parser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers to read from"
    )
    source_group.add_argument(
        "--archive", metavar="FOLDER", help="a folder of <topic>.parquet messages"
    )
    add = command.add_argument
    for topic_type in ("event", "order", "metric"):
        add(
            f"--{topic_type}-topic",
            default=f"{topic_type}_messages",
            help="default: %(default)s",
        )
    add(
        "--starting-offsets",
        default="latest",
        help="where a new stream joins a Kafka topic",
    )
    add(
        "--batch-limit",
        type=_positive,
        help="most messages per batch (default: each job's own)",
    )


def _stream_options(command: Parser) -> None:
    add = command.add_argument
    add("jobs", nargs="+", choices=JOBS, metavar="job", help="any of %(choices)s")
    add(
        "--drain", action="store_true", help="process what the topics hold now, and end"
    )
    add(
        "--trigger-seconds",
        type=_positive,
        help="time between batches (default: each job's own)",
    )
    add(
        "--rows-per-file",
        type=_positive,
        help="size Bronze event files by rows, not by bytes",
    )
    add(
        "--max-clock-lead",
        type=_minutes,
        metavar="MINUTES",
        default=MAX_CLOCK_LEAD,
        help="windows quarantine messages dated further than this past their arrival (default: 60)",
    )
    add(
        "--trust-clocks",
        dest="max_clock_lead",
        action="store_const",
        const=None,
        help="quarantine nothing, although one early clock can then close every window",
    )


def _erasure_options(command: Parser) -> None:
    command.add_argument(
        "--profiles", required=True, help="all remaining accounts, as Parquet"
    )


def _compaction_options(command: Parser) -> None:
    add = command.add_argument
    add(
        "--bronze-path",
        required=True,
        help="an event table partitioned by year, month and day",
    )
    add(
        "--days-back", type=int, default=1, help="how many days before today to include"
    )
    add = command.add_mutually_exclusive_group().add_argument
    add(
        "--target-files",
        type=_positive,
        help="most files per day (default: 16; 8 with --whole)",
    )
    add(
        "--by-size",
        action="store_true",
        help="a file and a task per 128 MB, however large a day",
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--in-place", action="store_true", help="replace the recent days"
    )
    mode_group.add_argument("--whole", action="store_true", help="replace every day")


def _gold_options(command: Parser) -> None:
    command.add_argument(
        "edition", choices=MARTS_BY_EDITION, help="which job has filled Silver"
    )


def _audit_options(command: Parser) -> None:
    command.add_argument(
        "edition", choices=DATASETS_BY_EDITION, help="which job has filled the lake"
    )


def _query_options(command: Parser) -> None:
    add = command.add_argument
    add(
        "name", choices=get_builtin_queries(), metavar="name", help="one of %(choices)s"
    )
    add("--source", required=True, help="the folder of raw tables")
    add(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )
    add("--output-format", choices=FORMATS, default="parquet")
