"""Vectorized 64-bit hashing of words, shingles and byte strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.batches import sizes_to_offsets, flatten_to_bytes, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Flattened word hashes and lengths for a batch of texts; text ``i`` starts at ``bounds[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def tokenize_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> HashedWords:
    """Split texts on whitespace and hash each word, ignoring case."""
    return _hash_words(_fold_case(texts), _NON_SPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array | pa.ChunkedArray) -> HashedWords:
    """Split texts into alphanumeric words and hash each word, ignoring case."""
    normalized = pc.replace_substring_regex(
        _fold_case(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    return _hash_words(normalized, _ALPHANUMERIC_TABLE)


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` word hashes."""
    return mix64(
        _combine_hashes(word_hashes, range(size), max(len(word_hashes) - size + 1, 0))
    )


def hash_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` bytes."""
    packed_bytes = _sliding_uint64(data) & _LOW_BYTE_MASKS[min(length, 8)]
    packed_bytes *= _FIRST
    packed_bytes ^= packed_bytes >> 32
    offsets = [*range(0, length - 8, 8), max(length - 8, 0)]
    return _combine_hashes(packed_bytes, offsets, max(len(data) - length + 1, 0))


def _combine_hashes(values: np.ndarray, offsets, n_windows: int) -> np.ndarray:
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined += values[offset : offset + n_windows]
        combined *= GOLDEN_GAMMA
    return combined


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _fold_case(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")


def _hash_words(
    texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes
) -> HashedWords:
    """Hash each word by mixing its eight-byte chunks and summing the results."""
    data, text_offsets = flatten_to_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.concatenate(
        [[False], is_word_byte[:-1] & is_word_byte[1:], [False]]
    )[: len(data) + 1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    packed_bytes = _sliding_uint64(data)
    hashes = mix64(
        packed_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offset = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        packed_bytes[starts[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    chunk_hashes = mix64(chunks + offset.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_word_idx] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return HashedWords(hashes, lengths, np.searchsorted(starts, text_offsets))
