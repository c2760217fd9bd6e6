"""Shared Spark helpers for corpus operators: configuration, column expressions and checkpoints."""

import os
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
)

from cartlake.session import overridden, configure_session
from cartlake.sources import files
from cartlake.sources.workspace import new_scratch_path

ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
DOCUMENT_KEY = ["doc_id", "variant"]


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size in bytes and make this package importable by local workers.

    On a cluster, ship the package with `--py-files` or install it in the worker environment.
    """
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        sc.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )
    return configure_session(spark)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    scratch_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet on shared storage and read it back, truncating its lineage.

    The copy survives executor loss, so upstream shuffle files are cleaned up immediately.
    Materialize an aggregate before joining it back to its input: only then can Spark split a
    skewed key.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    _write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, directory: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed checkpoint in `directory`, computing and writing it first if missing.

    Each attempt writes to its own subdirectory, which the `_finished` marker records only after
    the write completes.
    """
    marker_path = f"{directory}/_finished"
    if not (attempt_id := files.read_line(spark, marker_path)):
        attempt_id = uuid.uuid4().hex
        _write_parquet(compute(), f"{directory}/{attempt_id}")
        files.write_line(spark, marker_path, attempt_id)
    return spark.read.parquet(f"{directory}/{attempt_id}")


def _write_parquet(df: DataFrame, path: str) -> None:
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))


def variant(text: Column | str = "text") -> Column:
    """Return a CRC-32 checksum that distinguishes different texts with the same `doc_id`."""
    return crc32(to_utf8_bytes(text))


def select_keyed_content(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and UTF-8 `content` of rows with a non-null `doc_id`."""
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        variant().alias("variant"),
        to_utf8_bytes().alias("content"),
    )


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `DOCUMENT_KEY` in `keys`."""
    keyed = docs.select("doc_id", variant().alias("variant"), struct("*").alias("row"))
    return (
        keyed.join(keys, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
