"""Binary block format for token stores. A block holds whole documents and decodes independently.

A block has the following sections, in order. All numbers are little-endian.

- Preamble: the magic bytes `CTB1` and the CRC-32 of the rest of the block.
- Header: the document count, the distinct token id count, the directory size, and the CRC-32 of
  the token ids.
- Directory, as zlib-compressed int64: the delta-encoded document ids, the document lengths, the
  delta-encoded distinct token ids, and the word count per lane.
- Payload: the uint32 words of the range coder, which encodes each token id as its rank among the
  distinct ids.
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from cartlake.llm import range_coder

MAGIC = b"CTB1"
PREAMBLE = struct.Struct("<4sI")
HEADER = struct.Struct("<IIII")
ID_TYPE = np.dtype("<u4")


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class Block(NamedTuple):
    """Document ids, the token count of each document, and their concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def pack(block: Block) -> bytes:
    """Serialize and compress a block, which must contain at least one token id."""
    ids = np.ascontiguousarray(block.ids, ID_TYPE)
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    ranks = (np.cumsum(is_present) - 1).astype(np.min_scalar_type(len(alphabet)))
    words, lane_lengths = range_coder.encode(ranks[ids], len(alphabet))

    columns = (
        np.diff(block.doc_ids, prepend=0),
        block.lengths,
        np.diff(alphabet, prepend=0),
    )
    directory = zlib.compress(np.concatenate([*columns, lane_lengths], dtype="<i8"))
    header = HEADER.pack(
        len(block.doc_ids), len(alphabet), len(directory), zlib.crc32(ids)
    )
    body = header + directory + words.astype("<u4").tobytes()
    return PREAMBLE.pack(MAGIC, zlib.crc32(body)) + body


def unpack(data: bytes) -> Block:
    """Deserialize the output of `pack`, verifying the checksums of the bytes and decoded ids."""
    body = memoryview(data)[PREAMBLE.size :]
    if len(body) < HEADER.size or PREAMBLE.unpack_from(data) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    n_docs, n_symbols, directory_size, ids_checksum = HEADER.unpack_from(body)
    words_start = HEADER.size + directory_size
    directory = np.frombuffer(zlib.decompress(body[HEADER.size : words_start]), "<i8")
    doc_id_deltas, lengths, alphabet_deltas, lane_lengths = np.split(
        directory, np.cumsum([n_docs, n_docs, n_symbols])
    )
    words = np.frombuffer(body[words_start:], "<u4")
    ranks = range_coder.decode(words, lane_lengths, int(lengths.sum()), n_symbols)
    ids = np.cumsum(alphabet_deltas).astype(ID_TYPE).take(ranks)
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return Block(np.cumsum(doc_id_deltas), lengths, ids)
