"""File system utilities that use the Hadoop FileSystem API to support HDFS and object stores."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains data Spark would read, ignoring marker files and logs."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and any(
        not status.getPath().getName().startswith(("_", "."))
        for status in fs.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def read_line(spark: SparkSession, path: str) -> str:
    """Return the stripped contents of a single-line file, or an empty string if it is missing."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode().strip()
    finally:
        stream.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Create or overwrite a single-line file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()
