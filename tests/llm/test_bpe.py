"""Tests for the streaming BPE encoder and decoder, using the tokenizers library as the reference."""

from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cartlake.llm import queries
from cartlake.llm.bpe import decode_token_ids, encode_documents
from cartlake.llm.bpe_merges import MergeList
from cartlake.llm.bpe_transducer import Decoder, Encoder
from cartlake.llm.runtime import resolve_tokenizer_path
from cartlake.sources.local import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)
from tests.support import physical_plan, to_sorted_tuples

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "\n",
    " ",
    "1",
    "é",
    "!",
    "<|endoftext|>",
    "<|end",
]
REPETITIVE_TEXTS = [
    "語" * 200,
    "😀" * 120,
    "a" * 401,
    "-" * 500,
    " " * 400,
    "'" * 400,
    "ÃÂ" * 150,
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(
        MergeList(Path(resolve_tokenizer_path(queries.TRAINING_TOKENIZER)).read_bytes())
    )


def encode_in_chunks(encoder: Encoder, text: str, chunk_chars: int) -> list[int]:
    ids, buffers = [], [b""]
    for start in range(0, len(text), chunk_chars):
        end = start + chunk_chars
        (emitted_ids,), buffers = encoder.step(
            buffers, [text[start:end]], [end >= len(text)]
        )
        assert len(buffers[0]) <= encoder.max_held_bytes
        ids += emitted_ids.tolist()
    return ids


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
        "".join
    ),
    st.integers(1, 30),
)
def test_chunk_boundaries_do_not_affect_tokens(encoder, library, text, chunk_chars):
    assert encode_in_chunks(encoder, text, chunk_chars) == library.encode(text).ids


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from(FRAGMENTS + REPETITIVE_TEXTS), max_size=6).map("".join))
def test_pre_tokens_longer_than_lookahead_are_emitted_incrementally(
    encoder, library, text
):
    assert encode_in_chunks(encoder, text, 53) == library.encode(text).ids


def test_buffer_stays_bounded_for_very_long_word(encoder, library):
    word = prose(0, 20_000).replace(" ", "")
    assert encode_in_chunks(encoder, word, 1000) == library.encode(word).ids


def test_lookahead_covers_merge_chain_that_depends_on_last_character():
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    merges = [*zip(letters, letters[1:])][::-1]
    vocab = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(models.BPE({text: n for n, text in enumerate(vocab)}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoder = Encoder(MergeList(tokenizer.to_str().encode()))
    assert encoder.merges.lookahead == len(letters) - 1
    assert tokenizer.encode(letters).ids[0] != tokenizer.encode(letters[:-1]).ids[0]
    for text in (letters * 3, letters[:-1] * 3):
        assert encode_in_chunks(encoder, text, 1) == tokenizer.encode(text).ids


@settings(deadline=None)
@given(st.lists(st.integers(94, 187) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_reference(encoder, library, ids):
    decoder = Decoder(encoder.merges)
    text = "".join(decoder.step(np.array([token])) for token in ids) + decoder.finish()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_round_trip_query_matches_reference_and_restores_input(
    spark, tmp_path, library
):
    texts = [*EDGE_CASE_TEXTS, *FRAGMENTS, *load_sample_texts(), prose(0, 40_000)]
    report_df = queries.bpe_round_trip(spark, write_corpus(tmp_path, texts))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "").ids
        contents = ",".join(map(str, ids)), text or ""
        expected.append(
            (doc_id, len(ids), *(sha256(c.encode()).hexdigest() for c in contents))
        )
    assert to_sorted_tuples(report_df) == expected
    assert "Exchange" not in physical_plan(report_df)


def test_handles_nulls_duplicates_invalid_token_ids_and_empty_input(spark):
    path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    encoded_df = encode_documents(
        documents(spark, [(None, "a"), (1, None), (1, None)]), path
    )
    assert to_sorted_tuples(encoded_df) == [(None, [64]), (1, []), (1, [])]
    assert encode_documents(documents(spark, []), path).isEmpty()
    sequences_df = create_small_df(
        spark, [(None,), ([64, None, -3, 99_999, 65],)], "ids array<int>"
    )
    assert to_sorted_tuples(
        sequences_df.select(decode_token_ids(spark, "ids", path))
    ) == [("",), ("ab",)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeList(Path(resolve_tokenizer_path(queries.STORE_TOKENIZER)).read_bytes())
