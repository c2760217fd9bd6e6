"""Tests for splitting a task's rows into size-bounded batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.batching import by_size, rebatch_by_key


def test_by_size_fills_batches_and_isolates_oversized_items():
    batches = by_size(["ab", "c", "", "toolong", "d", "efg"], 3)
    assert list(batches) == [["ab", "c", ""], ["toolong"], ["d"], ["efg"]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_by_key_preserves_rows_and_never_splits_groups(
    keys, input_size, target_size
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_size)
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(key_batches, []) == keys
    assert all(
        previous[-1] < current[0]
        for previous, current in zip(key_batches, key_batches[1:])
    )
