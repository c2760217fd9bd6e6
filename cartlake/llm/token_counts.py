"""Token counting by batch encoding. Only counts leave the Python worker, and nothing is shuffled.

Long texts are split at safe boundaries, which no token can span. Each subsequent part overlaps the
previous one by one character, whose token count is then subtracted. This cancels out anything the
tokenizer prepends to a text, such as SentencePiece's leading space.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length
from sentencepiece import SentencePieceProcessor

from cartlake.llm.batching import by_size
from cartlake.llm.runtime import prepare_workers, to_utf8_bytes, sanitize_text
from cartlake.llm.word_cache import load_tokenizer

SPACE_MARKER = "▁"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    part_chars: int = 2048,
    batch_bytes: int = 1 << 18,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, without adding special tokens.

    `tokenizer_path` points to a SentencePiece `.model` or a Hugging Face tokenizers `.json` file.
    Texts are split into parts of about `part_chars` and encoded in batches of `batch_bytes`;
    neither setting affects the counts. Text with no safe boundary is encoded in one part.

    Null and empty texts have zero tokens. Rows are counted independently, so null and duplicate
    ids pass through. Empty input produces empty output.
    """
    spark = prepare_workers(docs.sparkSession)
    model_broadcast = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    is_json = tokenizer_path.endswith(".json")

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counter = _load_counter(model_broadcast.value, is_json)
        parts = (
            part
            for row, text in enumerate(texts)
            for part in _split_text(row, text.as_py(), counter, part_chars)
        )
        counts = np.zeros(len(texts), np.int64)
        for batch in by_size(parts, batch_bytes, lambda part: len(part.content)):
            rows, signs, contents = zip(*batch)
            np.add.at(counts, list(rows), np.multiply(signs, counter.lengths(contents)))
        return pa.array(counts)

    n_bytes = length(to_utf8_bytes()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        count_tokens_udf(sanitize_text()).alias("n_tokens"),
    )


class _TextPart(NamedTuple):
    row: int
    sign: int
    content: bytes


class _SentencePieceCounter:
    """Token counter for SentencePiece models.

    A boundary is safe if no vocabulary piece contains the character pair that spans it.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        self.letters = {
            piece for piece in pieces if len(piece) == 1 and self._is_plain(piece)
        }
        self.joinable = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def _is_plain(self, character: str) -> bool:
        return character.isalnum() and self.processor.normalize(character).endswith(
            character
        )

    def is_safe(self, before: str, after: str) -> bool:
        in_vocab = before in self.letters and (after == " " or after in self.letters)
        return (
            in_vocab and before + after.replace(" ", SPACE_MARKER) not in self.joinable
        )

    def lengths(self, contents: Sequence[bytes]) -> list[int]:
        return [
            len(ids) for ids in self.processor.encode(list(contents), num_threads=1)
        ]


class _TokenizersCounter:
    """Token counter for Hugging Face tokenizers.

    A boundary between a word and the following space is safe if the pre-tokenizer splits there.
    """

    def __init__(self, model: bytes) -> None:
        self.tokenizer = load_tokenizer(model)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.cuts_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b")) > 1
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def is_safe(self, before: str, after: str) -> bool:
        return self.cuts_words and after == " " and before.isalpha()

    def lengths(self, contents: Sequence[bytes]) -> list[int]:
        texts = [content.decode() for content in contents]
        return list(
            map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


@lru_cache(maxsize=2)
def _load_counter(
    model: bytes, is_json: bool
) -> _SentencePieceCounter | _TokenizersCounter:
    return _TokenizersCounter(model) if is_json else _SentencePieceCounter(model)


def _split_text(
    row: int,
    text: str,
    counter: _SentencePieceCounter | _TokenizersCounter,
    part_chars: int,
) -> Iterator[_TextPart]:
    start, end = 0, part_chars
    while end < len(text):
        if counter.is_safe(text[end - 1], text[end]):
            yield _TextPart(row, 1, text[start:end].encode())
            yield _TextPart(row, -1, text[end - 1].encode())
            start, end = end - 1, end + part_chars
        else:
            end += 1
    yield _TextPart(row, 1, text[start:].encode())
