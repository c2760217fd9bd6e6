"""Helpers for building small tables and comparing results."""

import contextlib
import io
import json
import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.schemas import MESSAGE_SCHEMA
from cartlake.sources.raw import RAW_SCHEMAS
from cartlake.sources.topics import ArchivedTopic

TOPICS = ("event_messages", "order_messages", "metric_messages")
SCHEMAS = {**RAW_SCHEMAS, **dict.fromkeys(TOPICS, MESSAGE_SCHEMA)}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def parse_naive_utc(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching the output of `records`."""
    return datetime.fromisoformat(text)


def event(
    event_id: str | None, at: str | None, loaded: str = "2024-12-20", **fields
) -> dict:
    """Build a raw user event with valid defaults, which `fields` can override."""
    return {
        "event_id": event_id,
        "session_id": "s1",
        "user_id": "u1",
        "event_timestamp": at,
        "action": "page_view",
        "session_duration_sec": 60,
        "ingestion_timestamp": parse_utc(loaded),
        **fields,
    }


def payload(event_id: str | None, at: str | None, **fields) -> str:
    """Build an `event` and serialize it to JSON without its ingestion timestamp."""
    body = event(event_id, at, **fields)
    del body["ingestion_timestamp"]
    return json.dumps(body)


def messages(
    values: Iterable[str | None],
    first_offset: int = 0,
    received: str = "2024-12-31T12:00",
) -> list[dict]:
    """Wrap the values in topic records, assigned round-robin to two partitions."""
    return [
        {
            "topic_offset": offset,
            "topic_partition": offset % 2,
            "received_at": parse_utc(received),
            "message_value": value,
        }
        for offset, value in enumerate(values, start=first_offset)
    ]


def make_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[Mapping], table_name: str = "user_events"
) -> DataFrame:
    """Create a DataFrame from the rows using the schema of the named raw table."""
    return spark.createDataFrame(
        make_arrow_table(rows, SCHEMAS[table_name]), SCHEMAS[table_name]
    )


def write_tables(
    output_dir: Path, base_dir: str | None = None, **tables: Sequence[Mapping]
) -> str:
    """Write every raw table as Parquet, appending the given rows to any read from `base_dir`."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        base_rows = (
            pq.read_table(f"{base_dir}/{name}.parquet").to_pylist() if base_dir else []
        )
        table = make_arrow_table([*base_rows, *tables.get(name, [])], schema)
        tz_naive_fields = [
            (
                field.with_type(pa.timestamp("us"))
                if pa.types.is_timestamp(field.type)
                else field
            )
            for field in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(tz_naive_fields)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class TopicProducer:
    """Test producer for a file-backed topic. Each `send` call writes one Parquet file."""

    def __init__(self, topic_dir: Path) -> None:
        topic_dir.mkdir()
        self.folder = topic_dir
        self.topic = ArchivedTopic(str(topic_dir))
        self._sent, self._opened = 0, time.time() - 3600

    def send(self, *values: str | None, received: str = "2024-12-31T12:00") -> Path:
        path = self.folder / f"from-{self._sent}.parquet"
        pq.write_table(
            make_arrow_table(messages(values, self._sent, received), MESSAGE_SCHEMA),
            path,
        )
        self._sent += len(values)
        # The file stream source processes files in order of modification time.
        os.utime(path, (self._opened, self._opened + self._sent))
        return path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with naive UTC timestamps regardless of the local time zone."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in _to_arrow(table).to_pylist()
    ]


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only `columns` if given."""
    rows = (
        tuple(row.values())
        for row in records(table.select([*columns]) if columns else table)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    tables = [_to_arrow(actual), _to_arrow(expected)]
    assert _get_column_types(tables[0]) == _get_column_types(tables[1])
    actual_rows, expected_rows = (
        sorted(records(table), key=_sort_key) for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        mismatched_columns = [
            name for name in left if not _values_equal(left[name], right[name])
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{left}\n{right}"


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the data files that Spark would read, as paths relative to `directory`."""
    part_files = (
        path.relative_to(directory) for path in Path(directory).rglob("part-*")
    )
    return {
        path for path in part_files if not any(part[0] in "_." for part in path.parts)
    }


def corrupt_data_files(directory: str) -> None:
    """Overwrite the data files with invalid content so that any job reading them fails."""
    for name in list_data_files(directory):
        Path(directory, name).write_text("not a Parquet file")


@contextlib.contextmanager
def stopping_at(
    target: object, method_name: str, predicate=lambda *_: True
) -> Iterator[None]:
    """Simulate a crash just before a matching method call, and assert that it aborts the block."""
    original = getattr(target, method_name)

    def inject_failure(*args):
        if predicate(*args):
            raise InterruptedError
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, method_name, inject_failure)
        yield


@contextlib.contextmanager
def rows_entering(
    target: object, method_name: str, predicate=lambda *_: True
) -> Iterator[list[int]]:
    """Record the input DataFrame's row count for each matching method call within the block."""
    original = getattr(target, method_name)
    counts = []

    def record_row_count(rows, *args):
        if predicate(rows, *args):
            counts.append(rows.count())
        return original(rows, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, record_row_count)
        yield counts


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _sort_key(row: dict) -> tuple:
    non_float_key = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row.values()
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)
    return left == right
