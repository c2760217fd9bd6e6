"""Tests for token counting, using full-text tokenization as the reference."""

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm import queries
from cartlake.llm.runtime import resolve_tokenizer_path
from cartlake.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)
from tests.support import physical_plan, to_sorted_tuples

TOKENIZERS = (
    queries.COUNTING_TOKENIZER,
    queries.STORE_TOKENIZER,
    queries.TRAINING_TOKENIZER,
)


def reference_token_counts(
    tokenizer_name: str, texts: list[str | None]
) -> list[tuple[int, int, int]]:
    texts, path = [text or "" for text in texts], resolve_tokenizer_path(tokenizer_name)
    if tokenizer_name.endswith(".json"):
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    return [
        (doc_id, len(text.encode()), len(encoded[doc_id]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_at_every_safe_boundary_preserves_counts(spark, name):
    unsplittable_texts = [
        "a" * 3000,
        " " * 100,
        "語言學" * 200,
        prose(1, 500).replace(" ", ""),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_TEXTS[1:]) * 3,
        prose(0, 500),
        *unsplittable_texts,
    ]
    docs = documents(spark, enumerate(texts))
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(name), part_chars=1, batch_bytes=500
    )
    assert to_sorted_tuples(counts_df) == reference_token_counts(name, texts)


def test_token_counts_query_flags_texts_exceeding_context_window(spark, tmp_path):
    texts = [
        *load_sample_texts(),
        "a" + " a" * 4095,
        "a" + " a" * 4096,
        prose(0, 200_000),
    ]
    counts_df = queries.token_counts(spark, write_corpus(tmp_path, texts))
    expected = reference_token_counts(queries.COUNTING_TOKENIZER, texts)
    assert to_sorted_tuples(counts_df) == [(*row, row[2] > 4096) for row in expected]
    assert "Exchange" not in physical_plan(counts_df)


def test_handles_null_and_duplicate_ids_invalid_utf8_and_empty_input(spark):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    docs = documents(spark, [(None, "a"), (1, "a"), (1, "a")])
    assert to_sorted_tuples(count_tokens(docs, path)) == [
        (None, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
    ]
    # Inject a synthetic invalid UTF-8 byte.
    invalid_utf8_df = docs.withColumn("text", lit(b"a\xff").cast("string"))
    assert set(
        to_sorted_tuples(count_tokens(invalid_utf8_df, path), "n_bytes", "n_tokens")
    ) == {(2, 2)}
    assert count_tokens(documents(spark, []), path).isEmpty()
