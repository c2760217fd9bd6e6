"""Minimizer-based text segmentation, in which identical windows always get the same anchor.

A *window* is any substring of a fixed number of bytes. Its *anchor* (minimizer) is the minimum hash
of the shorter n-grams inside it, so it depends only on the window's content. Adjacent windows
usually share an anchor, and a run of them forms one *segment*. Every window of a text belongs to
exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest

from cartlake.llm.batching import by_size, sizes_to_offsets
from cartlake.llm.suffix_array import uint64_view

SEGMENT_SCHEMA = "doc_id long, variant long, start int, length int, anchor long, digest long, turns int"
MIN_GRAM_BYTES = 8
BLOCK_BYTES = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def segment_texts(
    batch: pa.RecordBatch, window_size: int, gram_size: int
) -> Iterator[pa.RecordBatch]:
    """Split each `content` value into segments and yield them as `SEGMENT_SCHEMA` rows.

    `digest` is a hash of the segment's bytes. `turns` counts the positions its anchor is selected
    from; it exceeds 1 in periodic text, where a segment may contain duplicate windows.
    """
    chunks = (
        (row, offset, content[offset : offset + BLOCK_BYTES + window_size - 1])
        for row, content in enumerate(batch["content"].to_pylist())
        for offset in range(0, len(content) - window_size + 1, BLOCK_BYTES)
    )
    blocks = by_size(chunks, BLOCK_BYTES, lambda chunk: len(chunk[2]))
    results = [_segment_block(*zip(*block), window_size, gram_size) for block in blocks]
    if results:
        rows, starts, lengths, anchors, digests, anchor_counts = map(
            np.concatenate, zip(*results)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": starts.astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": digests,
                "turns": anchor_counts.astype(np.int32),
            }
        )


def _segment_block(
    rows: tuple[int],
    offsets: tuple[int],
    chunks: tuple[bytes],
    window_size: int,
    gram_size: int,
) -> tuple[np.ndarray, ...]:
    data = b"".join(chunks)
    bounds = sizes_to_offsets([len(chunk) for chunk in chunks])
    chunk_starts = bounds[:-1]
    start_limits = bounds[1:] - window_size + 1
    hashes = _hash_grams(np.frombuffer(data, np.uint8), gram_size)
    minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window_size - gram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    starts = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, chunk_starts
    )
    chunk_ids = np.searchsorted(chunk_starts, starts, "right") - 1
    in_bounds = starts < start_limits[chunk_ids]
    starts = starts[in_bounds]
    chunk_ids = chunk_ids[in_bounds]
    anchors = hashes[minimizers[starts] & POSITION_MASK]

    offset_bins = (starts - chunk_starts[chunk_ids]) // window_size
    is_boundary = (
        (np.diff(anchors) != 0)
        | (np.diff(chunk_ids) != 0)
        | (np.diff(offset_bins) != 0)
    )
    first_indices = np.flatnonzero(np.append(True, is_boundary))
    anchor_counts = np.diff(first_indices, append=len(starts))
    starts = starts[first_indices]
    chunk_ids = chunk_ids[first_indices]
    anchors = anchors[first_indices]
    ends = (
        np.minimum(np.append(starts[1:], len(data)), start_limits[chunk_ids])
        + window_size
        - 1
    )

    spans = zip(starts.tolist(), ends.tolist())
    digests = np.frombuffer(
        b"".join([xxh3_64_digest(data[start:end]) for start, end in spans]), "<i8"
    )
    doc_offsets = starts - chunk_starts[chunk_ids] + np.take(offsets, chunk_ids)
    return (
        np.take(rows, chunk_ids),
        doc_offsets,
        ends - starts,
        anchors,
        digests,
        anchor_counts,
    )


def _hash_grams(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = uint64_view(data) * HASH_MULTIPLIER
    for step in _doubling_steps(MIN_GRAM_BYTES, gram_size):
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * HASH_MULTIPLIER + hashes[step:]) * HASH_MULTIPLIER
    return hashes


def _doubling_steps(span: int, target_span: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from `span` to `target_span` by doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        yield step
        span += step
