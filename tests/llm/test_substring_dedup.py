"""Tests for suffix arrays and substring deduplication against naive sorting and window counting."""

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import queries, substring_dedup
from cartlake.llm.substring_dedup import remove_repeated_passages
from cartlake.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)
from tests.support import records, to_sorted_tuples


def brute_force_dedup(
    rows: list[tuple[int, str | None]], window_size: int
) -> list[dict]:
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in contents
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, contents):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "removed": spans,
                "kept": kept_bytes,
            }
        )
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 255]) | st.integers(0, 255), min_size=1, max_size=40
    ),
    st.integers(1, 5),
)
def test_suffix_and_lcp_arrays_match_naive_sort(values, repeats):
    text = bytes(values) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


def test_repeated_passages_query_matches_brute_force(spark, tmp_path):
    passage = prose(1, 200).replace("ü", "u")
    long_text = prose(2, 30_000)
    injected_texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
        passage[600:700],
        passage[700:800],
        passage[600:800],
        f"{passage[900:1150]} and again {passage[900:1150]}",
        "y" * 200,
        "z" * 201,
        "語" * 30_000,
        long_text,
        long_text[31_000:34_000],
    ]
    texts = [*injected_texts, *EDGE_CASE_TEXTS, *load_sample_texts()]
    actual = to_sorted_tuples(
        queries.repeated_passages(spark, write_corpus(tmp_path, texts))
    )
    assert [row[2] for row in actual[:7]] == [200, 200, 0, 0, 0, 0, 0]
    assert actual == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in map(
            dict.values, brute_force_dedup([*enumerate(texts)], 200)
        )
    ]


@pytest.mark.parametrize("min_bytes, anchor_limit", [(8, 1), (40, 2), (40, 1000)])
def test_splitting_skewed_anchors_does_not_affect_results(
    spark, min_bytes, anchor_limit
):
    shared_passage = prose(0, 12)
    rows = [
        (seed, f"{prose(seed % 40, 9)} {shared_passage} {prose(seed, 9)}")
        for seed in range(1, 60)
    ]
    rows += [(70, prose(70, 30)), (70, prose(70, 30)), (70, prose(71, 40)), (72, None)]
    docs = documents(spark, [*rows, (None, prose(71, 40))])
    actual = records(remove_repeated_passages(docs, min_bytes, anchor_limit))
    assert sorted(actual, key=str) == sorted(
        brute_force_dedup(rows, min_bytes), key=str
    )


def test_heavily_duplicated_row_emits_only_two_occurrences_per_digest(
    spark, monkeypatch
):
    original_fn = substring_dedup._witnesses
    captured_dfs = []

    def spy(*args):
        captured_dfs.append(original_fn(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(substring_dedup, "_witnesses", spy)
    rows = [*[(1, prose(1, 60))] * 300, (2, prose(2, 60))]
    actual = records(remove_repeated_passages(documents(spark, rows)))
    assert sorted(actual, key=str) == sorted(brute_force_dedup(rows, 200), key=str)
    assert set(
        to_sorted_tuples(captured_dfs[0].groupBy("digest").count(), "count")
    ) == {(2,)}


def test_handles_empty_input_and_rejects_too_small_min_bytes(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_passages(documents(spark, []), min_bytes=3)
