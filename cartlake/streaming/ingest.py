"""Streams that ingest topics into the lake, writing one row or line per message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    input_file_name,
    lit,
)

from cartlake.functions.json_text import is_object
from cartlake.functions.measures import aggregate_measures, total
from cartlake.functions.times import (
    DAY_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    calendar_columns,
)
from cartlake.operators.decoding import decode_events, decode_metrics, decode_orders
from cartlake.operators.events import (
    INGESTION_TIME_COLUMN,
    PROCESSING_TIME_COLUMN,
    enrich_lean,
)
from cartlake.operators.validation import LEAN_VALIDATION
from cartlake.plans.bronze import to_archive_lines, read_events
from cartlake.plans.merge import merge_events
from cartlake.schemas import INT, MESSAGE_SCHEMA, TEXT, record
from cartlake.sources.lake import Lake
from cartlake.sources.topics import MESSAGE_ID_COLUMNS, Topic
from cartlake.streaming import sinks
from cartlake.streaming.intake import read_topic
from cartlake.streaming.sinks import OutputTable
from cartlake.streaming.supervisor import Streams

TRIGGER_SECONDS = 300
BATCH_LIMIT = 50_000
ROWS_PER_FILE = 100_000
ARCHIVE_ROTATE_SECONDS = 120
ARCHIVE_RECORDS_PER_FILE = 500
QUARANTINE_TABLE_NAME = "event_messages"

# Among messages with the same event id and time, keep the one that sorts highest on these columns.
MESSAGE_TIE_BREAKERS = ("received_at", *MESSAGE_ID_COLUMNS)


def bronze_events(messages_df: DataFrame) -> DataFrame:
    """Decode event messages into unfiltered Bronze rows with ingestion time and date columns."""
    return _to_bronze(
        decode_events(messages_df), "event_timestamp", ("hour", *DAY_PARTITION_COLUMNS)
    )


def bronze_orders(messages_df: DataFrame) -> DataFrame:
    """Decode order messages into Bronze rows, including nested line items and the net amount."""
    return _to_bronze(
        decode_orders(messages_df), "order_timestamp", MONTH_PARTITION_COLUMNS
    )


def build_silver_event_versions(messages_df: DataFrame) -> DataFrame:
    """Convert valid event messages to lean Silver rows with audit timestamps, keeping duplicates."""
    events_df = decode_events(messages_df.drop("message_key"))
    audit_columns = dict.fromkeys(
        (INGESTION_TIME_COLUMN, PROCESSING_TIME_COLUMN), current_timestamp()
    )
    return enrich_lean(LEAN_VALIDATION.accepted(events_df)).withColumns(audit_columns)


def land_events(
    streams: Streams,
    topic: Topic,
    trigger_seconds: float = TRIGGER_SECONDS,
    batch_limit: int | None = BATCH_LIMIT,
    rows_per_file: int | None = None,
    skip_backlog: bool = False,
    name: str = "bronze_events",
) -> OutputTable:
    """Append the event topic to Bronze.

    Args:
        streams: The supervisor that runs the query.
        topic: The event topic.
        trigger_seconds: The interval between micro-batches.
        batch_limit: The maximum number of messages per micro-batch.
        rows_per_file: Size files by row count instead of bytes; see `sinks.MessageAppender`.
        skip_backlog: On the first start only, skip the messages already in the topic.
        name: The name of the query and its checkpoint.
    """
    messages_df = read_topic(
        streams,
        topic,
        name,
        batch_limit,
        gather_seconds=trigger_seconds,
        skip_backlog=skip_backlog,
    )
    table = streams.lake.bronze_events
    bronze_df = bronze_events(messages_df)
    streams.start(
        name,
        sinks.build_append_writer(bronze_df, table, rows_per_file),
        trigger_seconds,
    )
    return OutputTable(table, bronze_df.schema)


def land_orders(
    streams: Streams,
    topic: Topic,
    trigger_seconds: float = TRIGGER_SECONDS,
    batch_limit: int | None = BATCH_LIMIT,
    name: str = "bronze_orders",
) -> OutputTable:
    """Append the order topic to Bronze, including status updates and duplicates."""
    messages_df = read_topic(
        streams, topic, name, batch_limit, gather_seconds=trigger_seconds
    )
    table = streams.lake.bronze_orders
    bronze_df = bronze_orders(messages_df)
    streams.start(name, sinks.build_append_writer(bronze_df, table), trigger_seconds)
    return OutputTable(table, bronze_df.schema)


def land_metrics(
    streams: Streams,
    topic: Topic,
    trigger_seconds: float = TRIGGER_SECONDS,
    batch_limit: int | None = BATCH_LIMIT,
    name: str = "bronze_metrics",
) -> OutputTable:
    """Append the metric topic to Bronze."""
    messages_df = read_topic(
        streams, topic, name, batch_limit, gather_seconds=trigger_seconds
    )
    table = streams.lake.bronze("metrics", DAY_PARTITION_COLUMNS)
    bronze_df = _to_bronze(
        decode_metrics(messages_df), "event_timestamp", DAY_PARTITION_COLUMNS
    )
    streams.start(name, sinks.build_append_writer(bronze_df, table), trigger_seconds)
    return OutputTable(table, bronze_df.schema)


def summarise_topic_coverage(
    messages_df: DataFrame, ingested_df: DataFrame
) -> DataFrame:
    """Return message counts and the ingested offset range for each topic partition."""
    offset_column = "topic_offset"
    source_counts_df = aggregate_measures(
        messages_df, ["topic_partition"], messages=count("*")
    )
    ingested_stats_df = aggregate_measures(
        ingested_df,
        ["topic_partition"],
        followed=count("*"),
        first_offset=F.min(offset_column),
        last_offset=F.max(offset_column),
    )
    coverage_df = source_counts_df.join(
        ingested_stats_df, "topic_partition", "left"
    ).fillna({"followed": 0})
    return coverage_df.withColumn("skipped", col("messages") - col("followed"))


def archive_json(
    streams: Streams,
    topic: Topic,
    trigger_seconds: float = ARCHIVE_ROTATE_SECONDS,
    batch_limit: int | None = None,
    records_per_file: int = ARCHIVE_RECORDS_PER_FILE,
) -> None:
    """Archive JSON objects verbatim, partitioned by topic partition, and quarantine the rest.

    Files are rotated at `records_per_file` records or at the end of a micro-batch.
    """
    lake, name = streams.lake, "json_archive"
    messages_df = read_topic(
        streams, topic, name, batch_limit, gather_seconds=trigger_seconds
    )
    archive_writer = (
        to_archive_lines(messages_df)
        .writeStream.format("text")
        .partitionBy("topic_partition")
        .options(path=lake.json_archive, maxRecordsPerFile=records_per_file)
    )
    streams.start(name, archive_writer, trigger_seconds)
    malformed_df = messages_df.filter(~is_object(col("message_value")))
    quarantine_writer = sinks.build_file_writer(
        malformed_df, lake.quarantine(QUARANTINE_TABLE_NAME)
    )
    streams.start("json_quarantine", quarantine_writer, trigger_seconds)


def summarise_archive(lake: Lake) -> DataFrame:
    """Count archived and quarantined messages, distinct event ids and files per topic partition."""
    archive_df = read_events(lake, "json", record(event_id=TEXT, topic_partition=INT))
    records_per_file_df = archive_df.groupBy(
        "topic_partition", input_file_name()
    ).count()
    combined_df = (
        records_per_file_df.select("topic_partition", col("count").alias("records"))
        .unionByName(archive_df.distinct(), allowMissingColumns=True)
        .unionByName(
            lake.quarantine(QUARANTINE_TABLE_NAME).read(MESSAGE_SCHEMA),
            allowMissingColumns=True,
        )
    )
    return aggregate_measures(
        combined_df,
        ["topic_partition"],
        landed=total("records"),
        quarantined=count("topic_offset"),
        distinct_event_ids=count("event_id"),
        file_count=count("records"),
        largest_file=coalesce(F.max("records"), lit(0)),
    )


def stream_events_to_silver(
    streams: Streams,
    topic: Topic,
    trigger_seconds: float = TRIGGER_SECONDS,
    batch_limit: int | None = BATCH_LIMIT,
) -> OutputTable:
    """Upsert events from the topic directly into the lean Silver table.

    Events are deduplicated against the table itself, so the query is stateless and arbitrarily
    late messages can still update an event. A table with another edition's schema is rejected.
    """
    table = streams.lake.silver_events
    name = "silver_events"
    messages_df = read_topic(
        streams, topic, name, batch_limit, gather_seconds=trigger_seconds
    )
    versions_df = build_silver_event_versions(messages_df)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_events(table, batch_df, MESSAGE_TIE_BREAKERS)

    streams.start(
        name, versions_df.writeStream.foreachBatch(upsert_batch), trigger_seconds
    )
    return OutputTable(table, versions_df.schema)


def _to_bronze(
    decoded_df: DataFrame, timestamp_column: str, calendar_fields: tuple[str, ...]
) -> DataFrame:
    derived_columns = {
        INGESTION_TIME_COLUMN: current_timestamp(),
        **calendar_columns(timestamp_column, calendar_fields),
    }
    return decoded_df.drop("message_key").withColumns(derived_columns)
