"""Constant-memory streaming transducers for byte-level BPE encoding and decoding.

The encoder reads a chunk, emits the tokens that further input cannot change, and buffers the
remaining bytes. A token is stable once its piece (pre-token) has ended, or once the merge list's
lookahead has been read past it. Texts are processed in batches, so each step takes only a few
vectorized operations.
"""

import codecs
import re
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from cartlake.llm.batching import joined, sizes_to_offsets, slice_by_offsets
from cartlake.llm.bpe_merges import MergeList

# Pieces are the matches of this regex, found here by comparing the classes of adjacent characters:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
UNSEEN, LETTER, NUMBER, OTHER, SPACE = range(5)
# Whether a piece starts at a character depends on that character and the next one.
PIECE_LOOKAHEAD_BYTES = 8


class Encoder:
    """Streaming BPE encoder. The only per-text state is the pending bytes passed between steps."""

    def __init__(self, merges: MergeList) -> None:
        self.merges = merges
        longest_first = sorted(merges.special, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._undecided = PIECE_LOOKAHEAD_BYTES + max(
            map(len, merges.special), default=0
        )
        self._lookahead = max(merges.lookahead, PIECE_LOOKAHEAD_BYTES)
        self._kinds = np.full(0x110000, UNSEEN, np.uint8)
        self.max_held_bytes = (
            self._undecided + self._lookahead + int(merges.sizes.max())
        )

    def step(
        self, pending: Sequence[bytes], chunks: Sequence[str], is_last: Sequence[bool]
    ) -> tuple[list[np.ndarray], list[bytes]]:
        """Encode the next chunk of each text and return its stable tokens and pending bytes."""
        buffers = [tail + chunk.encode() for tail, chunk in zip(pending, chunks)]
        data = b"".join(buffers)
        text_offsets = sizes_to_offsets([len(buffer) for buffer in buffers])
        piece_offsets = self._piece_bounds(data, text_offsets)
        pieces = pc.dictionary_encode(slice_by_offsets(data, piece_offsets))
        tokens = (
            self.merges.apply(pieces.dictionary)
            .take(pieces.indices)
            .flatten()
            .to_numpy()
        )

        starts, ends = text_offsets[:-1], text_offsets[1:]
        safe_ends = np.maximum(ends - self._undecided, starts)
        open_piece_starts = piece_offsets[
            np.searchsorted(piece_offsets, safe_ends, "right") - 1
        ]
        stable_ends = np.where(
            is_last, ends, np.maximum(open_piece_starts, safe_ends - self._lookahead)
        )
        token_offsets = sizes_to_offsets(self.merges.sizes.take(tokens))
        emit_starts = np.searchsorted(token_offsets, starts)
        emit_ends = np.searchsorted(token_offsets, stable_ends, "right") - 1
        emitted = [tokens[start:end] for start, end in zip(emit_starts, emit_ends)]
        return emitted, [
            data[start:end] for start, end in zip(token_offsets[emit_ends], ends)
        ]

    def _piece_bounds(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return piece start offsets plus the end offset. Texts and special tokens force a split."""
        special_spans = [
            match.span() for match in self._search(self._special, data, text_offsets)
        ]
        segment_offsets = np.union1d(text_offsets, np.array(special_spans, np.int64))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[segment_offsets] = True

        # A text may resume mid-character; its leading continuation bytes belong to the next piece.
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        code_points = np.frombuffer(
            data.decode(errors="ignore").encode("utf-32-le"), "<u4"
        )
        char_classes = self._kinds_of(code_points)
        is_interior = np.ones(len(char_offsets) + 1, bool)
        is_interior[np.searchsorted(char_offsets, segment_offsets)] = False
        is_start = np.append(False, char_classes[1:] != char_classes[:-1])[
            : len(char_offsets)
        ]
        is_last_space = (char_classes[:-1] == SPACE) & is_start[1:] & is_interior[1:-1]
        is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        is_start[:-1] |= is_last_space
        is_boundary[char_offsets[is_start & is_interior[:-1]]] = True

        for match in self._search(CONTRACTION_PATTERN, data, segment_offsets):
            if is_boundary[match.start()]:
                is_boundary[match.start() + 1], is_boundary[match.end()] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    @staticmethod
    def _search(
        pattern: re.Pattern, data: bytes, offsets: np.ndarray
    ) -> list[re.Match]:
        segments = zip(offsets.tolist(), offsets[1:].tolist())
        return [
            match
            for start, end in segments
            for match in pattern.finditer(data, start, end)
        ]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        for code_point in np.unique(code_points[char_classes == UNSEEN]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        return char_classes if char_classes.all() else self._kinds.take(code_points)


def _classify_character(character: str) -> int:
    """Classify using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenize(example + character)) == 1:
            return char_class
    return SPACE


class Decoder:
    """Streaming BPE decoder. Its only state is up to three bytes of an incomplete UTF-8 character.

    Invalid UTF-8 bytes are replaced with U+FFFD. Null and unknown ids are skipped.
    """

    def __init__(self, merges: MergeList) -> None:
        self._spellings = merges.spellings
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def step(self, tokens: np.ndarray) -> str:
        """Decode the next tokens and return the characters they complete."""
        valid_ids = tokens[(tokens >= 0) & (tokens < len(self._spellings))].astype(
            np.int64
        )
        token_bytes = joined(
            self._spellings.take(valid_ids), np.array([0, len(valid_ids)])
        )
        return self._characters.decode(token_bytes[0].as_py())

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._characters.decode(b"", final=True)
