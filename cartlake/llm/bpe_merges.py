"""Byte-level BPE merge rules: loading them, computing their lookahead and applying them."""

import heapq
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from cartlake.llm.batching import sizes_to_offsets

# Vocabulary files map these bytes to the same code point, and the rest to U+0100 and up, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
POSITION_BITS = 6
MAX_SHORT_PIECE_LENGTH = 1 << POSITION_BITS
NO_MERGE = (1 << 24) - 1


class MergeList:
    """Vocabulary and merges of a tokenizers `.json`. Rejects settings that would change the ids."""

    def __init__(self, model_file: bytes) -> None:
        config = json.loads(model_file)
        _validate_tokenizer_settings(config)
        vocab = config["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(unprintable)
        }

        self.special = {
            entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in self.special.items()}
        for token, token_id in vocab.items():
            id_to_bytes[token_id] = id_to_bytes.get(token_id) or bytes(
                map(char_to_byte.get, token)
            )
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self.spellings = pa.array(token_bytes)
        self.sizes = np.array([*map(len, token_bytes)])
        self.byte_tokens = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )

        raw_merges = config["model"]["merges"]
        pairs = (pair.split() if isinstance(pair, str) else pair for pair in raw_merges)
        self.merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = (
            np.array(self.merges, np.int64).reshape(-1, 3).T
        )
        self.products = merged_ids.astype(np.int32)
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Return the number of bytes that must follow a token before further input cannot change it.

        Future input can consume the last token as the left side of a merge. The preceding token
        may then merge differently, but only in a later merge whose right side starts with the
        consumed token, and so on. The lookahead is the length in bytes of the longest such chain.
        """
        left_child = dict.fromkeys(self.byte_tokens.tolist())
        for left, right, merged in self.merges:
            if (
                left not in left_child
                or right not in left_child
                or merged in left_child
            ):
                raise ValueError(
                    "Each merge must make a new token from tokens made before it"
                )
            left_child[merged] = left
        sizes = self.sizes.tolist()
        chain_bytes_by_token = [0] * len(sizes)
        max_chain_bytes = 0
        for left, right, _ in reversed(self.merges):
            chain_bytes = sizes[left] + chain_bytes_by_token[left]
            max_chain_bytes = max(max_chain_bytes, chain_bytes)
            while right is not None:
                chain_bytes_by_token[right] = max(
                    chain_bytes_by_token[right], chain_bytes
                )
                right = left_child[right]
        return max_chain_bytes

    def apply(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Tokenize each non-empty piece, applying the lowest-rank merge first, leftmost on ties."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)
        data = np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        starts, lengths = offsets[:-1], np.diff(offsets)
        # The output has one slot per input byte; each piece's tokens fill its leading slots.
        output = np.full(len(data), -1, np.int32)
        counts = np.zeros(len(pieces), np.int64)
        for token_bytes, token_id in self.special.items():
            if (index := pieces.index(token_bytes).as_py()) >= 0:
                output[starts[index]], counts[index], lengths[index] = token_id, 1, 0
        for index in np.flatnonzero(lengths > MAX_SHORT_PIECE_LENGTH):
            tokens = self._merge_long(
                self.byte_tokens[data[starts[index] : offsets[index + 1]]]
            )
            output[starts[index] : starts[index] + len(tokens)], counts[index] = (
                tokens,
                len(tokens),
            )
        for indices, tokens in self._merge_short(data, starts, lengths):
            output[starts[indices] + np.arange(len(tokens))[:, None]] = tokens
            counts[indices] = len(tokens)
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), output[output >= 0])

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of fully merged short pieces and their tokens, one column per piece.

        All pieces with the same token count are merged in one vectorized step. Each step removes
        a row from the matrix, and pieces whose byte length equals the new row count are then added.
        """
        max_length = int(
            lengths.max(initial=0, where=lengths <= MAX_SHORT_PIECE_LENGTH)
        )
        indices = np.empty(0, np.intp)
        tokens = ranks = np.empty((max_length, 0), np.int32)
        for n_tokens in range(max_length, 0, -1):
            positions = np.arange(n_tokens, dtype=np.int32)[:, None]
            new_indices = np.flatnonzero(lengths == n_tokens)
            new_bytes = data.take(starts[new_indices] + positions).astype(np.intp)
            new_ranks = np.full(new_bytes.shape, NO_MERGE, np.int32)
            new_ranks[:-1] = self._byte_pair_ranks.take(
                new_bytes[:-1] << 8 | new_bytes[1:]
            )
            indices = np.append(indices, new_indices)
            tokens = np.hstack(
                [tokens, self.byte_tokens.take(new_bytes)], dtype=np.int32
            )
            ranks = np.hstack([ranks, new_ranks])

            best = (ranks << POSITION_BITS | positions).min(0)
            can_merge = best >> POSITION_BITS != NO_MERGE
            yield indices[~can_merge], tokens.compress(~can_merge, 1)
            indices = indices[can_merge]
            best = best[can_merge]
            tokens, ranks = self._merge(
                tokens.compress(can_merge, 1), ranks.compress(can_merge, 1), best
            )

    def _merge(
        self, tokens: np.ndarray, ranks: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the best merge in each column and update the ranks of the two adjacent pairs."""
        pos = best & (MAX_SHORT_PIECE_LENGTH - 1)
        cols = np.arange(len(best))
        last_row = len(tokens) - 2
        shift_mask = np.arange(last_row + 1, dtype=np.int32)[:, None] >= pos
        tokens, ranks = (
            arr[:-1] + shift_mask * np.diff(arr, axis=0) for arr in (tokens, ranks)
        )
        tokens[pos, cols] = self.products.take(best >> POSITION_BITS)
        for pair_pos, in_bounds in ((pos - 1, pos > 0), (pos, pos < last_row)):
            cells = (pair_pos * len(best) + cols)[in_bounds]
            ranks.put(
                cells, self._ranks(tokens.take(cells), tokens.take(cells + len(best)))
            )
        return tokens, ranks

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return (
            self._pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
            & NO_MERGE
        )

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        left_ids = self.byte_tokens.repeat(256)
        right_ids = np.tile(self.byte_tokens, 256)
        return self._ranks(left_ids, right_ids).astype(np.int32)

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }

    def _merge_long(self, byte_tokens: np.ndarray) -> list[int]:
        """Tokenize one long piece in the same merge order, using a min-heap and a linked list."""
        tokens = [None, *byte_tokens.tolist(), None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int]] = []

        def push_candidate(pos: int) -> None:
            if (
                rank := self._rank_of.get((tokens[pos], tokens[next_pos[pos]]))
            ) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(byte_tokens)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged = self.merges[rank]
            if tokens[pos] == left and tokens[next_pos[pos]] == right:
                tokens[pos], tokens[next_pos[pos]] = merged, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token is not None]


def _validate_tokenizer_settings(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported")
