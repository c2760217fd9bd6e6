"""Tests for the range coder, token block serialization and the token store."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlake.llm import queries, range_coder, word_cache
from cartlake.llm.runtime import resolve_tokenizer_path
from cartlake.llm.token_blocks import Block, CorruptBlockError, pack, unpack
from cartlake.llm.token_store import read_token_store, write_token_store
from cartlake.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)
from tests.support import list_data_files, physical_plan, to_sorted_tuples


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def bits_per_id(ids: np.ndarray) -> float:
    packed = pack(Block(np.array([0]), np.array([len(ids)]), ids))
    assert np.array_equal(unpack(packed).ids, ids)
    return 8 * len(packed) / len(ids)


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 2**32), st.integers(1, 60_000), st.sampled_from([1, 2, 300, 70_000])
)
def test_range_coder_round_trip(seed, count, n_symbols):
    symbols = np.random.default_rng(seed).zipf(1.2, count) % n_symbols
    words, lengths = range_coder.encode(symbols, n_symbols)
    assert np.array_equal(range_coder.decode(words, lengths, count, n_symbols), symbols)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert 8 < bits_per_id(rng.integers(0, 256, 100_000)) < 8.4
    assert bits_per_id(rng.geometric(0.5, 100_000)) < 2.4
    assert bits_per_id(np.resize(rng.permutation(251), 100_000)) < 1
    # Needs an order-2 context: each id has many successors, but each pair almost always has one.
    assert bits_per_id(np.resize(rng.integers(0, 256, 5003), 200_000)) < 2.5


def test_unpack_rejects_corrupt_block():
    packed = pack(Block(np.array([-5, 2**62]), np.array([2, 1]), np.array([7, 1, 1])))
    assert unpack(packed).doc_ids.tolist() == [-5, 2**62]
    # Simulate corruption with bit flips and truncation.
    bit_flipped = [
        packed[:i] + bytes([byte ^ 1]) + packed[i + 1 :]
        for i, byte in enumerate(packed)
    ]
    for corrupted in [*bit_flipped, packed[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            unpack(corrupted)


def test_word_cache_matches_reference_when_full(monkeypatch):
    monkeypatch.setattr(word_cache, "REMEMBERED_BYTES", 1000)
    with open(resolve_tokenizer_path(queries.STORE_TOKENIZER), "rb") as model_file:
        cache = word_cache.WordCache(model_file.read())
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 300),
        prose(2, 300).title() + "!?",
        "x" * 5000,
    ]
    for _ in range(2):
        packed = cache.encode(pa.array(texts)).to_pylist()
        actual = [np.frombuffer(ids, "<u4").tolist() for ids in packed]
        assert actual == reference_token_ids(queries.STORE_TOKENIZER, texts)
        assert 0 < cache.known.nbytes <= 1000


@pytest.mark.parametrize(
    "tokenizer", [queries.STORE_TOKENIZER, queries.TRAINING_TOKENIZER]
)
def test_store_is_ordered_by_doc_id_across_shards_and_blocks(
    spark, tmp_path, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 3000), *(prose(seed, 40) for seed in range(30))]
    rows = [
        *zip(range(900, -900, -37), texts),
        (5, "twice"),
        (5, "twice"),
        (5, "and another"),
    ]
    docs = documents(spark, [*rows, (None, "no id")])
    store_path = str(tmp_path / "store")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            docs, store_path, resolve_tokenizer_path(tokenizer), end_id=9, block_ids=400
        )

    rows.sort()
    sequences = [
        token_ids + [9]
        for token_ids in reference_token_ids(tokenizer, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    assert to_sorted_tuples(read_token_store(spark, store_path)) == [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(rows, offsets, sequences)
    ]
    blocks_df = spark.read.parquet(f"{store_path}/blocks")
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 1


@pytest.fixture
def small_store(spark, tmp_path):
    docs = documents(spark, [(seed, prose(seed, 40)) for seed in range(40)])
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tokenizer_path = resolve_tokenizer_path(queries.STORE_TOKENIZER)
        write_token_store(docs, str(tmp_path), tokenizer_path, end_id=1, block_ids=400)
    return tmp_path


def test_range_read_preserves_global_offsets_and_pushes_down_filter(spark, small_store):
    range_df = read_token_store(spark, str(small_store), between=(9, 21))
    assert (
        to_sorted_tuples(range_df)
        == to_sorted_tuples(read_token_store(spark, str(small_store)))[9:22]
    )
    assert "GreaterThanOrEqual(last_id,9)" in physical_plan(range_df)


def test_rejects_store_with_missing_data_file(spark, small_store):
    (small_store / "blocks" / max(list_data_files(small_store / "blocks"))).unlink()
    with pytest.raises(CorruptBlockError, match="lost"):
        read_token_store(spark, str(small_store))


def test_empty_store_round_trip(spark, tmp_path):
    store_path = str(tmp_path / "store")
    write_token_store(
        documents(spark, []),
        store_path,
        resolve_tokenizer_path(queries.STORE_TOKENIZER),
        1,
    )
    assert read_token_store(spark, store_path).isEmpty()


def test_stored_token_ids_query_matches_reference(spark, tmp_path):
    texts = [*load_sample_texts(), *EDGE_CASE_TEXTS]
    sequences = [
        token_ids + [1]
        for token_ids in reference_token_ids(queries.STORE_TOKENIZER, texts)
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    assert to_sorted_tuples(
        queries.stored_token_ids(spark, write_corpus(tmp_path, texts))
    ) == [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, (offset, token_ids) in enumerate(zip(offsets, sequences))
    ]
