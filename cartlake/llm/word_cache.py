"""Encoding with the tokenizers library, asking it about each different word only once."""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartlake.llm.batching import joined, slice_by_offsets
from cartlake.llm.token_blocks import ID_TYPE

REMEMBERED_BYTES = 16 << 20
WORDS_PER_CALL = 64
PROBE_TEXT = " It's 12\tO'Clock,\r\n  Été \x0b́ ΟΔΟΣ\x0cΣ Word?! Unheardofword. a"


def load_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer that neither cuts nor pads, and keeps to the one core that a task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache:
    """Turns texts into ids without added special tokens, packed as little-endian uint32.

    A tokenizer that ignores case and white space encodes a word alike wherever it stands, so known
    words are looked up. A tokenizer that fails the `PROBE` for this is handed whole texts.
    """

    def __init__(self, model: bytes) -> None:
        self.tokenizer = load_tokenizer(model)
        self.known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = True
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._punctuation = "".join(
            set(string.punctuation) - {token[-1] for token in added}
        )
        probes = [PROBE_TEXT, *added, *map(str.upper, added)]
        self._by_word = self._encode_words(pa.array(probes)).to_pylist() == self._ask(
            probes
        )

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """The packed ids of each text."""
        if self._by_word:
            return self._encode_words(texts.cast(pa.string()))
        return pa.array(self._ask(texts.to_pylist()), pa.binary())

    def _encode_words(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        spellings = pc.dictionary_encode(words.values)
        parts = self._look_up(self._stems_and_endings(spellings.dictionary))
        by_spelling = joined(parts, np.arange(0, len(parts) + 1, 2))
        return joined(by_spelling.take(spellings.indices), words.offsets.to_numpy())

    def _stems_and_endings(self, words: pa.StringArray) -> pa.StringArray:
        """Cut each word in two before any closing punctuation, and lower-case the plain stems."""
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(words) + 1)
        stem_lengths = pc.binary_length(
            pc.ascii_rtrim(words, self._punctuation)
        ).to_numpy()
        stem_ends = bounds[:-1] + stem_lengths
        last_bytes = np.append(np.uint8(0), np.frombuffer(data, np.uint8))[stem_ends]
        after_letter = (stem_lengths > 0) & ((last_bytes | 0x20) - ord("a") < 26)
        cuts = bounds.repeat(2)[1:]
        cuts[1::2] = np.where(after_letter, stem_ends, bounds[1:])
        parts = slice_by_offsets(data, cuts).view(pa.string())
        return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        # A dictionary lists values as they first occur, so the known words keep their numbers.
        coded = pc.dictionary_encode(pa.concat_arrays([self.known, words]))
        numbers = coded.indices[len(self.known) :]
        new = coded.dictionary[len(self.known) :]
        ids = pa.concat_arrays([self._known_ids, self._learn(new)])
        # Frequent words are met first, so a full cache gives up its latest quarter.
        size = coded.dictionary.nbytes
        kept = len(coded.dictionary)
        if size > REMEMBERED_BYTES:
            kept = int(kept * 0.75 * REMEMBERED_BYTES / size)
        self.known, self._known_ids = coded.dictionary[:kept], ids[:kept]
        return ids.take(numbers)

    def _learn(self, words: pa.StringArray) -> pa.BinaryArray:
        """Plain words cost far less as running text, which is cut at the tokens that end words."""
        is_plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        spelled = words.to_numpy(zero_copy_only=False)
        groups = np.array_split(spelled[is_plain], 1 + is_plain.sum() // WORDS_PER_CALL)
        running = b"".join(self._ask([" ".join(group) for group in groups]))
        ends = np.flatnonzero(self._ends_word[np.frombuffer(running, ID_TYPE)]) + 1
        if len(ends) != is_plain.sum():
            return pa.array(self._ask(spelled.tolist()), pa.binary())
        plain = slice_by_offsets(running, np.append(0, ends) * ID_TYPE.itemsize)
        others = pa.array(self._ask(spelled[~is_plain].tolist()), pa.binary())
        places = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        return pa.concat_arrays([plain, others]).take(places)

    def _ask(self, texts: list[str]) -> list[bytes]:
        encode = self.tokenizer.encode_batch_fast
        ids = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return [np.array(own, ID_TYPE).tobytes() for own in ids]


@lru_cache(maxsize=1)
def word_cache(model: bytes) -> WordCache:
    """The cache of this Python worker, which lasts from task to task."""
    return WordCache(model)
