"""Shared fixtures: a Spark session, empty lakes, raw table directories and topic producers."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartlake.session import create_local_session
from cartlake.sources.lake import Lake
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.support import TopicProducer, get_sample_dir, write_tables

# Test queries are too short to benefit from the JVM's optimising JIT compiler or a large heap.
TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.defaultJavaOptions": TEST_JVM_OPTIONS,
    }
    session = create_local_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the smallest sample tables plus the edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("shop"), get_sample_dir("sf0.001"), **EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def mirrored_lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.mirrored_at(spark, str(tmp_path / "lakes"))


@pytest.fixture
def feed(tmp_path: Path) -> TopicProducer:
    return TopicProducer(tmp_path / "topic")


@pytest.fixture
def order_feed(tmp_path: Path) -> TopicProducer:
    return TopicProducer(tmp_path / "order_topic")
