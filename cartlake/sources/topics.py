"""Kafka and archived topic sources that produce streams with `schemas.MESSAGE_SCHEMA`."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.schemas import MESSAGE_SCHEMA

MESSAGE_ID_COLUMNS = ("topic_partition", "topic_offset")


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. Requires the `spark-sql-kafka-0-10` package on the classpath.

    By default, a new stream starts at the latest offsets and does not fail when retention
    has deleted unread messages.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self, batch_limit: int | None = None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        rate_limit_options = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            **rate_limit_options,
            **self.extra_options,
        }

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most `batch_limit` messages per micro-batch."""
        reader = spark.readStream.format("kafka").options(**self.options(batch_limit))
        return from_kafka(reader.load())


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match `schemas.MESSAGE_SCHEMA`."""
    return records_df.select(
        col("offset").alias("topic_offset"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("message_value"),
    )


@dataclass(frozen=True)
class ArchivedTopic:
    """A topic archived in a Parquet file, or in a directory that may still receive new files.

    If `expiring` is set, files that retention deletes before they are read are skipped.
    """

    path: str
    expiring: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently archived messages as a batch DataFrame."""
        reader = spark.read.schema(MESSAGE_SCHEMA).option(
            "ignoreMissingFiles", self.expiring
        )
        return reader.parquet(self.path)

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream whole files, oldest first. `streaming.intake` splits them into smaller batches."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "ignoreMissingFiles", self.expiring
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches one.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")


Topic = KafkaTopic | ArchivedTopic
