"""Rate-limited topic reads.

The Kafka source limits micro-batches by offset, but the file source reads whole files of any size.
A distributed, exactly-once relay query therefore first rewrites an archive into small segment
files, and each micro-batch reads a few of them.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.schemas import MESSAGE_SCHEMA
from cartlake.sources import files
from cartlake.sources.topics import KafkaTopic, Topic
from cartlake.streaming.supervisor import Streams

log = logging.getLogger(__name__)

SEGMENTS_PER_BATCH = 8
RELAY_TRIGGER_SECONDS = 1


def read_topic(
    streams: Streams,
    topic: Topic,
    name: str,
    batch_limit: int | None,
    *,
    gather_seconds: float | None = None,
    skip_backlog: bool = False,
    all_at_once: bool = False,
) -> DataFrame:
    """Read a topic as a stream, with at most `batch_limit` messages per micro-batch.

    Args:
        streams: The supervisor that will run the consuming query.
        topic: The topic to read.
        name: The name of the consuming query, or a common name if several share this input.
        batch_limit: The maximum number of messages per micro-batch, or `None` for no limit.
        gather_seconds: Relay the archive files that arrive within this interval together, in any
            order. By default they are relayed one at a time, which preserves their order.
        skip_backlog: On the first start only, skip the messages already in the topic.
        all_at_once: Disable the limit for this run. The checkpoint remains compatible with
            rate-limited runs.
    """
    spark = streams.spark
    is_kafka = isinstance(topic, KafkaTopic)
    if is_kafka or not _uses_relay(streams, name, batch_limit):
        if skip_backlog:
            noop_writer = topic.stream(spark).writeStream.foreachBatch(lambda *_: None)
            _skip_backlog(streams, name, noop_writer)
        if batch_limit is None or all_at_once:
            return topic.stream(spark)
        return topic.stream(spark, batch_limit if is_kafka else 1)

    relay_name = f"{name}_segments"
    segments_dir = f"{streams.lake.segments}/{name}"
    segments_per_batch = min(SEGMENTS_PER_BATCH, batch_limit or 1)

    def build_segment_writer(messages_df: DataFrame) -> DataStreamWriter:
        writer = messages_df.writeStream.format("parquet")
        return writer.options(
            path=segments_dir,
            maxRecordsPerFile=(batch_limit or 0) // segments_per_batch,
        )

    if skip_backlog:
        _skip_backlog(
            streams,
            relay_name,
            build_segment_writer(topic.stream(spark).filter(lit(False))),
        )
    source_df = topic.stream(spark, files_per_batch=None if gather_seconds else 1)
    streams.start_upstream(
        relay_name,
        build_segment_writer(source_df),
        gather_seconds or RELAY_TRIGGER_SECONDS,
    )
    rate_limit_options = (
        {}
        if batch_limit is None or all_at_once
        else {"maxFilesPerTrigger": segments_per_batch}
    )
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .options(**rate_limit_options)
        .parquet(segments_dir)
    )


def _uses_relay(streams: Streams, name: str, batch_limit: int | None) -> bool:
    """Return whether the query reads relayed segments instead of the archive files.

    A checkpoint tracks the files it has read, so this choice is persisted on the first start.
    """
    route_path = f"{streams.checkpoint(name)}.route"
    route = files.read_line(streams.spark, route_path)
    if not route:
        is_first_start = not files.exists(streams.spark, streams.checkpoint(name))
        route = "segments" if batch_limit and is_first_start else "archive"
        files.write_line(streams.spark, route_path, route)
    if batch_limit and route == "archive":
        log.warning(
            "%s began on whole archive files, so it takes one file per batch", name
        )
    return route == "segments"


def _skip_backlog(streams: Streams, name: str, noop_writer: DataStreamWriter) -> None:
    """Advance a new checkpoint to the end of the topic by running one no-op micro-batch."""
    checkpoint_path = streams.checkpoint(name)
    if not files.exists(streams.spark, checkpoint_path):
        noop_writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        ).awaitTermination()
