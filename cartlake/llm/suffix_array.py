"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and LCP arrays.

Only *S-type* suffixes, those smaller than their successor, are sorted directly. The order of the
remaining *L-type* suffixes is induced in one scan of the buckets. Every step is vectorized.
"""

import numpy as np

from cartlake.llm.batching import spread

SYMBOLS_PER_KEY = 3
SYMBOL_BITS = 10


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets of a non-empty byte array, in lexicographic suffix order."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    run_lengths = np.diff(run_ends, prepend=-1, append=len(data) - 1)
    is_s_type = np.append(data[run_ends] < data[run_ends + 1], False).repeat(
        run_lengths
    )
    return _induce_sort(data, is_s_type, _sort_s_type_suffixes(data, is_s_type))


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous; 0 for the first.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the
    suffixes starting at that byte. Only the remaining, irreducible pairs are compared
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    words = uint64_view(np.append(data, np.zeros(8, np.uint8)))
    preceding = np.append(np.int16(-1), data)[suffix_array]
    irreducible = np.flatnonzero(preceding[1:] != preceding[:-1])
    starts = pos = suffix_array[irreducible + 1]
    prev_pos = suffix_array[irreducible]
    match_ends = np.arange(size)
    while len(starts):
        diff_bits = words[pos] ^ words[prev_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + equal_bytes
        active = equal_bytes == 8
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class _Ranking:
    """An incrementally refined sort order. Tied items are ranked by their group's first position."""

    def __init__(self, count: int) -> None:
        self.order = np.arange(count)
        self.ranks = np.zeros(count, np.int64)

    def refine(
        self, positions: np.ndarray, items: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sort whole groups of tied items by another key; return a mask of positions still tied."""
        keys = self.ranks.take(items) << 32 | keys
        sort_order = keys.argsort(kind="stable")
        items = items.take(sort_order)
        keys = keys.take(sort_order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        self.order[positions] = items
        self.ranks[items] = np.maximum.accumulate(positions * is_boundary[:-1])
        return ~(is_boundary[:-1] & is_boundary[1:])


def _sort_s_type_suffixes(data: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Stage one: sort by the bytes up to the next S-type suffix; break ties by prefix doubling."""
    starts = np.flatnonzero(is_s_type)
    gaps = np.diff(starts, append=len(data))
    symbols = np.append(
        2 * data.astype(np.int32) + is_s_type + 1, np.zeros(SYMBOLS_PER_KEY, np.int32)
    )
    keys = symbols[:-2] << 2 * SYMBOL_BITS | symbols[1:-1] << SYMBOL_BITS | symbols[2:]
    ranking = _Ranking(len(starts))

    positions, depth = np.arange(len(starts)), 0
    while len(positions):
        items = ranking.order.take(positions)
        is_tied = ranking.refine(
            positions, items, keys.take(starts.take(items) + depth)
        )
        depth += SYMBOLS_PER_KEY
        positions = positions[
            is_tied & (gaps.take(ranking.order.take(positions)) >= depth)
        ]

    positions, step = np.arange(len(starts)), 1
    while len(positions):
        items = ranking.order.take(positions)
        positions = positions[
            ranking.refine(
                positions, items, ranking.ranks.take(items + step, mode="clip")
            )
        ]
        step *= 2
    return starts[ranking.order]


def _induce_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Stage two: scan the buckets and append each suffix's L-type predecessor to its own bucket.

    A bucket holds the suffixes that share a first byte: L-type first, then S-type.
    """
    bucket_sizes = np.bincount(data, minlength=256)
    s_type_sizes = np.bincount(data[sorted_s_type], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    heads = bucket_ends - bucket_sizes
    s_type_starts = bucket_ends - s_type_sizes
    suffix_array = np.empty(len(data), np.intp)
    suffix_array[spread(s_type_starts, s_type_sizes)] = sorted_s_type
    follows_l_type = np.append(False, ~is_s_type)

    def append_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[follows_l_type.take(suffixes)] - 1
        first_bytes = data.take(predecessors)
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[spread(heads, counts)] = predecessors.take(
            first_bytes.argsort(kind="stable")
        )
        heads[:] += counts

    append_predecessors(np.array([len(data)]))
    scan_pos = 0
    for byte in np.flatnonzero(bucket_sizes):
        while scan_pos < bucket_ends[byte]:
            filled_end = (
                heads[byte] if heads[byte] < s_type_starts[byte] else bucket_ends[byte]
            )
            append_predecessors(suffix_array[scan_pos:filled_end])
            scan_pos = filled_end
    return suffix_array
