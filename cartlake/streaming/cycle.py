"""A scheduled incremental run of the lean pipeline, from the event topic to the marts."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.operators.events import INGESTION_TIME_COLUMN
from cartlake.plans import compaction, deliveries, etl
from cartlake.sources import files
from cartlake.sources.lake import Lake
from cartlake.sources.topics import Topic
from cartlake.streaming import ingest
from cartlake.streaming.supervisor import Streams


def run_cycle(
    lake: Lake, topic: Topic, today: date, batch_limit: int | None = None
) -> bool:
    """Ingest new messages, compact recent Bronze partitions, and refresh Silver and Gold.

    New rows are identified by batch id rather than by date, so the result matches a full load
    however late they arrive. The high-water mark is committed last, so an interrupted run can
    simply be retried. Returns whether there was anything to merge.
    """
    with Streams(lake, drain=True) as streams:
        ingest.land_events(streams, topic, batch_limit=batch_limit)
    compaction.compact_in_place(lake.bronze_events, compaction.get_recent_period(today))
    if not lake.bronze_events.exists():
        return False

    high_water_mark_path = f"{lake.state}/last_merged_batch.txt"
    first_batch_id = int(files.read_line(lake.spark, high_water_mark_path) or -1) + 1
    new_events_df = lake.bronze_events.read().filter(col("batch_id") >= first_batch_id)
    (last_batch_id,) = new_events_df.agg(F.max("batch_id")).first()
    if last_batch_id is None:
        return False
    # Ingestion time depends on the schedule, so null it out to keep it from breaking version ties.
    updates_df = new_events_df.withColumn(
        INGESTION_TIME_COLUMN, lit(None).cast("timestamp")
    )
    merge_result = deliveries.merge_delivery(
        lake.silver_events, updates_df, first_batch_id
    )
    etl.publish_lean(
        lake,
        merge_result.events,
        deliveries.refresh_sessions(lake.silver_sessions, merge_result),
    )
    files.write_line(lake.spark, high_water_mark_path, str(last_batch_id))
    return True
