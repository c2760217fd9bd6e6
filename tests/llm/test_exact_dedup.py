"""Tests for exact deduplication, using a group-by on the full text as the reference."""

from collections import defaultdict

import duckdb
import pytest

from cartlake.llm import queries, queries_sql
from cartlake.llm.exact_dedup import (
    MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    fingerprints,
)
from cartlake.llm.runtime import select_keyed_content, prepare_workers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)
from tests.support import assert_tables_equal, to_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (i, ids[-1], len(ids), i == ids[-1]) for ids in groups.values() for i in ids
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    content_df = select_keyed_content(
        documents(prepare_workers(spark), enumerate(EDGE_CASE_TEXTS))
    )
    expected = [
        int.from_bytes((text or "").encode().lower()) % MODULUS
        for text in EDGE_CASE_TEXTS
    ]
    fingerprints_df = fingerprints(content_df, chunk_bytes, MODULUS)
    assert to_sorted_tuples(fingerprints_df, "doc_id", "fingerprint") == list(
        enumerate(expected)
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    texts = ["abcdef", "abcdeg", "ABCDEF", "xbcdef", "abcdeg", "abcdef", "été", "Été"]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), chunk_bytes=2, modulus=1
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_dedup(texts)


def test_long_texts_and_large_groups_match_reference_sql(spark, tmp_path):
    long_text = prose(0, 60_000)
    texts = [
        *load_sample_texts(),
        *EDGE_CASE_TEXTS,
        long_text + "a",
        long_text + "A",
        long_text + "b",
        *["Copy"] * 500,
    ]
    data_dir = write_corpus(tmp_path, texts)
    actual = queries.exact_duplicates(spark, data_dir).toArrow()
    assert to_sorted_tuples(actual, *RESULT_COLUMNS) == brute_force_dedup(texts)
    expected = duckdb.read_parquet(f"{data_dir}/documents.parquet").query(
        "documents", queries_sql.EXACT_DUPLICATES
    )
    assert_tables_equal(actual, expected.to_arrow_table())


def test_group_sizes_with_duplicate_rows_match_reference_sql(spark, tmp_path):
    long_text = prose(0, 20_000)
    rows = [
        *[(9, "Copy")] * 200,
        *[(1, "copy")] * 3,
        (2, "COPY"),
        *[(3, long_text)] * 2,
        (3, "other"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = duckdb.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").query(
        "documents", queries_sql.EXACT_DUPLICATES
    )
    assert_tables_equal(
        queries.exact_duplicates(spark, str(tmp_path)), expected.to_arrow_table()
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    expected_rows = [(2, "SAME"), (4, ""), (5, "one id"), (5, "two texts")]
    docs = documents(
        spark, [*expected_rows, (1, "same"), (2, "SAME"), (3, None), (None, "no id")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
