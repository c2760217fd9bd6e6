"""Byte-level BPE encoding and decoding of a corpus. Neither requires a shuffle."""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cartlake.llm.batching import by_size, sizes_to_offsets
from cartlake.llm.bpe_merges import MergeList
from cartlake.llm.bpe_transducer import Decoder, Encoder
from cartlake.llm.runtime import prepare_workers, sanitize_text

CHUNK_LENGTH = 1 << 14
CHARS_PER_STEP = 1 << 21


def encode_documents(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = CHUNK_LENGTH
) -> DataFrame:
    """Return `doc_id` and token `ids` per row, matching the tokenizers library for a `.json` file.

    Special tokens are not added, but any that appear literally in a text are encoded to their ids.
    Texts of any length are processed `chunk_chars` characters at a time, which does not affect the
    result. Null and empty texts produce an empty array. Rows are encoded independently, so null
    and duplicate `doc_id` values pass through. Empty input produces empty output.
    """
    tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _encode(_load_encoder(tokenizer.value), texts, chunk_chars)

    return docs.select("doc_id", encode_udf(sanitize_text()).alias("ids"))


def decode_token_ids(
    spark: SparkSession, ids: Column | str, tokenizer_path: str
) -> Column:
    """Decode token ids to text, keeping special tokens. A null array decodes to an empty string."""
    tokenizer = _broadcast_tokenizer(spark, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(sequences: pa.Array) -> pa.Array:
        return _decode(Decoder(_load_encoder(tokenizer.value).merges), sequences)

    return decode_udf(ids)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the output of `encode_documents` plus the round-tripped text as `decoded`.

    Both steps run in one Python worker. With two chained UDFs, Spark would encode every text twice.
    """
    tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encoder = _load_encoder(tokenizer.value)
        ids = _encode(encoder, texts, CHUNK_LENGTH)
        decoded = _decode(Decoder(encoder.merges), ids)
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return docs.select("doc_id", round_trip_udf(sanitize_text()).alias("both")).select(
        "doc_id", "both.*"
    )


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    return prepare_workers(spark).sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )


@lru_cache(maxsize=1)
def _load_encoder(model_file: bytes) -> Encoder:
    return Encoder(MergeList(model_file))


def _encode(encoder: Encoder, texts: pa.Array, chunk_chars: int) -> pa.ListArray:
    batches = by_size(
        texts.to_pylist(), CHARS_PER_STEP, lambda text: min(len(text), chunk_chars)
    )
    ids = [
        seq for batch in batches for seq in _encode_chunks(encoder, batch, chunk_chars)
    ]
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(seq) for seq in ids]), np.concatenate(ids)
    )


def _encode_chunks(
    encoder: Encoder, texts: list[str], chunk_chars: int
) -> Iterator[np.ndarray]:
    """Stream a batch of texts through the encoder, one chunk per unfinished text in each step."""
    emitted: list[list[np.ndarray]] = [[] for _ in texts]
    pending, offset = dict.fromkeys(range(len(texts)), b""), 0
    while pending:
        chunks = [texts[row][offset : offset + chunk_chars] for row in pending]
        offset += chunk_chars
        is_last = [len(texts[row]) <= offset for row in pending]
        tokens, tails = encoder.step(list(pending.values()), chunks, is_last)
        for row, stable_tokens in zip(pending, tokens):
            emitted[row].append(stable_tokens)
        pending = {
            row: tail
            for row, tail, is_done in zip(pending, tails, is_last)
            if not is_done
        }
    return map(np.concatenate, emitted)


def _decode(decoder: Decoder, sequences: pa.ListArray) -> pa.StringArray:
    def decode_sequence(tokens: np.ndarray) -> str:
        chunks = (
            tokens[i : i + CHUNK_LENGTH] for i in range(0, len(tokens), CHUNK_LENGTH)
        )
        return "".join(map(decoder.step, chunks)) + decoder.finish()

    offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    flat_ids = sequences.flatten().fill_null(-1).to_numpy()
    return pa.array(
        map(decode_sequence, np.split(flat_ids, offsets[1:-1])), pa.string()
    )
