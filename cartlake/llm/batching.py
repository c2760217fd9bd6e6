"""Helpers for splitting a task's rows into batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")


def by_size(
    items: Iterable[Item], max_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items up to a total of `max_size`. An oversized item gets its own batch."""
    batch: list[Item] = []
    batch_size = 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` into tables of about `n_rows` rows, never splitting a group."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        keys = pending[key].to_numpy()
        start = 0
        while start + n_rows < len(keys) and keys[start + n_rows - 1] != keys[-1]:
            end = int(np.searchsorted(keys, keys[start + n_rows - 1], "right"))
            yield pending.slice(start, end - start)
            start = end
        pending = pending.slice(start)
    if pending:
        yield pending


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` into one array."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def slice_by_offsets(
    data: bytes | memoryview | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def joined(values: pa.BinaryArray, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between consecutive group offsets without copying their bytes."""
    _, offsets, data = values.buffers()
    return slice_by_offsets(
        data, np.frombuffer(offsets, np.int32)[values.offset + group_offsets]
    )
