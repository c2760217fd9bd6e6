"""Tests for SimHash and its Gray-code index, using all-pairs comparison as the reference."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartlake.llm import queries
from cartlake.llm.gray_index import GrayIndex, gray_rank
from cartlake.llm.runtime import prepare_workers
from cartlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from cartlake.sources.local import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)
from tests.support import to_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_fingerprint_chains(num_chains: int, chain_length: int) -> np.ndarray:
    """Generate distinct fingerprints from random walks that flip up to five bits per step."""
    rng = np.random.default_rng(0)
    bits = np.uint64(1) << rng.integers(0, 64, (num_chains, chain_length, 5), np.uint64)
    flip_masks = np.bitwise_or.reduce(bits * (rng.random(bits.shape) < 0.55), axis=2)
    flip_masks[:, 0] = rng.integers(0, 2**64, num_chains, np.uint64)
    return np.unique(np.bitwise_xor.accumulate(flip_masks, axis=1))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[gray_rank(codes).argsort()]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_index_connected_components_match_brute_force(distance):
    values = generate_fingerprint_chains(20, 35)
    src, dst = GrayIndex(values, np.zeros(len(values), int)).spanning_links(distance)
    nodes = values.tolist()
    edges = [*zip(src.tolist(), dst.tolist())]
    assert len(edges) < len(nodes)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_pairs(nodes, distance)
    )


@pytest.mark.parametrize("bucket_limit", [1, 1000])
def test_splitting_skewed_buckets_preserves_connected_components(spark, bucket_limit):
    skewed_fingerprints = (
        np.random.default_rng(1).integers(0, 2**16, 150, np.uint64) << 48
    )
    nodes = (
        np.union1d(generate_fingerprint_chains(10, 30), skewed_fingerprints)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = create_small_df(
        prepare_workers(spark), zip(nodes), "fingerprint long"
    )
    edges = to_sorted_tuples(link_fingerprints(fingerprints_df, 2, bucket_limit))
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_pairs(nodes, 2)
    )


def test_near_duplicates_query_matches_brute_force(spark, tmp_path):
    long_text = prose(0, 25_000)
    injected_texts = [
        long_text,
        long_text.title() + " tail",
        "one" + " " * 200_000 + "two",
        "ONE\ttwo",
    ]
    texts = [*injected_texts, *EDGE_CASE_TEXTS, *load_sample_texts()]
    fingerprints = [reference_simhash(text) for text in texts]
    components = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 3)
    )
    actual = to_sorted_tuples(
        queries.near_duplicates(spark, write_corpus(tmp_path, texts))
    )
    assert actual == [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(map(fingerprints.index, components[fingerprint])),
        )
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = prose(0, 5000)
    expected_rows = [(1, text), (3, None), (5, prose(1, 50))]
    docs = documents(
        spark,
        [*expected_rows, (1, text), (2, text + " more"), (4, " "), (None, "no id")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
