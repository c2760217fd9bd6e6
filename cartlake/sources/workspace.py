"""Checkpoints, snapshots and scratch directories on shared storage that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Unlike Snappy, Zstandard compresses random ids. Small row groups keep the denser files splittable.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 << 20)}

Snapshot = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartlake-")
        fs, hadoop_path = files.resolve(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of `df` and return the checkpointed DataFrame.

    Apply this to an aggregate before joining on its grouping keys. Otherwise the join reuses its
    partitioning, and Spark cannot split a key that is skewed on the other side.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory, and delete it only if the block exits without an error."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


@contextmanager
def snapshots(spark: SparkSession) -> Iterator[Snapshot]:
    """Yield a function that materialises a DataFrame as Parquet for the duration of the block.

    Unlike a cached DataFrame, a snapshot is never recomputed, so it remains valid while its
    source tables are rewritten.
    """
    with own_folder(spark, f"{get_checkpoint_dir(spark)}/snapshots") as snapshot_dir:

        def snapshot(df: DataFrame) -> DataFrame:
            path = f"{snapshot_dir}/{uuid.uuid4().hex}"
            df.write.options(**PARQUET_OPTIONS).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield snapshot
