"""Run and monitor named streaming queries concurrently, each with its own checkpoint."""

import logging
import signal
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.session import overridden
from cartlake.sources.lake import Lake
from cartlake.sources.local import create_small_df

log = logging.getLogger(__name__)

POLL_SECONDS = 1.0
STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
# A query copies the session config at startup, so config overrides are serialized across threads.
_START_LOCK = threading.Lock()


@dataclass
class StreamProgress:
    """Cumulative batch metrics for one stream. Empty batches only add to the total duration.

    `late_rows` counts rows dropped by the watermark. Spark measures this after partial
    aggregation; use `realtime.audit_late_events` for the number of messages.
    """

    stream_name: str
    input_rows: int = 0
    batches: int = 0
    largest_batch: int = 0
    total_duration_ms: int = 0
    status: str = "running"
    late_rows: int = 0

    def record(
        self, batch_id: int, input_rows: int, duration_ms: int, late_rows: int
    ) -> None:
        """Log a completed batch, as a warning if it dropped late rows, and update the totals."""
        log.log(
            logging.WARNING if late_rows else logging.INFO,
            "%s: batch %d, %d rows, %d ms, %d dropped as late",
            *(self.stream_name, batch_id, input_rows, duration_ms, late_rows),
        )
        self.late_rows += late_rows
        self.input_rows += input_rows
        self.batches += input_rows > 0
        self.largest_batch = max(self.largest_batch, input_rows)
        self.total_duration_ms += duration_ms


@dataclass
class _MonitoredQuery:
    query: StreamingQuery
    progress: StreamProgress
    last_batch: int = -1

    def log_new_batches(self) -> None:
        for update in self.query.recentProgress:
            # Idle queries also report progress, using the id of a batch that has not run yet.
            if update.batchId > self.last_batch and "addBatch" in update.durationMs:
                self.last_batch = update.batchId
                duration_ms = update.durationMs["triggerExecution"]
                late_rows = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in update.stateOperators
                )
                self.progress.record(
                    update.batchId, update.numInputRows, duration_ms, late_rows
                )


class Streams:
    """Manages a group of streaming queries that write to one lake.

    Exiting a `with` block waits for the streams started in it. A failure or an interrupt stops
    all of them; on restart, each resumes from its checkpoint.

    Args:
        lake: The lake that stores the tables and checkpoints.
        drain: Process the currently available messages and stop, instead of running continuously.
        state_partitions: Number of partitions for stateful operators, fixed once checkpointed.
            Defaults to `spark.sql.shuffle.partitions` if that is set, else to the number of cores.
        trigger_seconds: Trigger interval for all streams, overriding their individual intervals.
    """

    def __init__(
        self,
        lake: Lake,
        drain: bool = False,
        state_partitions: int | None = None,
        trigger_seconds: float | None = None,
    ) -> None:
        self.lake = lake
        self.spark = lake.spark
        self.drain = drain
        self._trigger_seconds = trigger_seconds
        self._state_partitions = (
            state_partitions
            or self.spark.conf.get("spark.sql.shuffle.partitions", None)
            or self.spark.sparkContext.defaultParallelism
        )
        self._watched: list[_MonitoredQuery] = []

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is not None:
            self.stop()
            return
        self.wait()
        for error in self.errors():
            raise error

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.lake.checkpoints}/{name}"

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        trigger_seconds: float,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a stream in the given output mode. Drain mode ignores the trigger interval."""
        query = self._launch(
            name, writer, self._trigger_seconds or trigger_seconds, output_mode
        )
        self._watched.append(_MonitoredQuery(query, StreamProgress(name)))
        return query

    def has_started(self, name: str) -> bool:
        """Return whether a stream with this name has been started in the group."""
        return any(stream.progress.stream_name == name for stream in self._watched)

    def start_upstream(
        self, name: str, writer: DataStreamWriter, trigger_seconds: float
    ) -> None:
        """Start an upstream query once. In drain mode, wait for it to end before readers start."""
        interval_seconds = min(
            trigger_seconds, self._trigger_seconds or trigger_seconds
        )
        if self.drain:
            self._launch(name, writer, interval_seconds, "append").awaitTermination()
        elif not self.has_started(name):
            query = self._launch(name, writer, interval_seconds, "append")
            self._watched.append(_MonitoredQuery(query, StreamProgress(name)))

    def wait(self) -> None:
        """Log batch progress until all streams terminate or one fails, then stop the rest.

        Raises:
            KeyboardInterrupt: One of `STOP_SIGNALS` was received. All streams are stopped first.
        """
        with _defer_stop_signals() as interrupted:
            try:
                self._watch(interrupted)
            finally:
                self.stop()

    def stop(self) -> None:
        """Stop every stream and log its final batches."""
        for stream in self._watched:
            stream.query.stop()
            stream.log_new_batches()
            stream.progress.status = "failed" if stream.query.exception() else "stopped"

    def errors(self) -> list[StreamingQueryException]:
        """Return the exceptions of the streams that have failed so far."""
        return [
            error for stream in self._watched if (error := stream.query.exception())
        ]

    def report(self) -> DataFrame:
        """Return one row of `StreamProgress` metrics per stream."""
        return create_small_df(
            self.spark,
            [astuple(stream.progress) for stream in self._watched],
            "stream_name string, input_rows long, batches long, largest_batch long,"
            "total_duration_ms long, status string, late_rows long",
        )

    def _launch(
        self,
        name: str,
        writer: DataStreamWriter,
        interval_seconds: float,
        output_mode: str,
    ) -> StreamingQuery:
        # Query names must be unique within a session, which may serve several lakes.
        writer = writer.queryName(f"{name} in {self.lake.root}").outputMode(output_mode)
        writer = writer.option("checkpointLocation", self.checkpoint(name))
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
        conf_overrides = {
            "spark.sql.shuffle.partitions": str(self._state_partitions),
            # No-data micro-batches are only needed in append mode, where they can close windows.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                output_mode == "append"
            ).lower(),
        }
        with _START_LOCK, overridden(self.spark, conf_overrides):
            return writer.start()

    def _watch(self, interrupted: threading.Event) -> None:
        while (
            (active_queries := self._running())
            and not self.errors()
            and not interrupted.is_set()
        ):
            try:
                active_queries[0].awaitTermination(POLL_SECONDS)
            except StreamingQueryException:
                return
            for stream in self._watched:
                stream.log_new_batches()

    def _running(self) -> list[StreamingQuery]:
        return [stream.query for stream in self._watched if stream.query.isActive]


@contextmanager
def _defer_stop_signals() -> Iterator[threading.Event]:
    """Defer stop signals until the block exits. PySpark's handler would fail in-flight batches."""
    interrupted = threading.Event()
    handled_signals = (
        STOP_SIGNALS if threading.current_thread() is threading.main_thread() else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: interrupted.set())
        for signum in handled_signals
    }
    try:
        yield interrupted
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler or signal.SIG_DFL)
    if interrupted.is_set():
        raise KeyboardInterrupt
