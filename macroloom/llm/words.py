"""Vectorized word splitting and hashing for batches of text, avoiding per-word Python loops."""

from collections.abc import Callable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from macroloom.llm.arrays import Ragged, splitmix64_mix

SPACE = np.uint8(ord(" "))

_MAX_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# Limits the cache to a few tens of megabytes of words and token ids.
_MAX_CACHED_IDS = 1 << 21


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab to carriage return)."""
    return (data != SPACE) & (data - np.uint8(9) > 4)


class Words(NamedTuple):
    """A batch of texts split into words.

    ``spelled`` has one row per word, holding its bytes and a trailing space. ``offsets`` groups the
    words by text.
    """

    spelled: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> "Words":
        """Split on ASCII whitespace. ``lower`` lowercases A-Z only. Null texts have no words."""
        data, text_offsets = Ragged.of_bytes(texts).ended_with(SPACE)
        is_word_byte = is_non_whitespace(data)
        is_word_end = ~is_word_byte & np.roll(is_word_byte, 1)
        offsets = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        data = np.where(is_word_byte, data, SPACE)[is_word_byte | is_word_end]
        if lower:
            data += (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(Ragged(data, word_offsets), offsets)

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.spelled.to_binary().dictionary_encode()
        return Ragged.of_bytes(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        return hash_words(self.spelled)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            self.offsets[-1]
        )


def hash_words(words: Ragged) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return hash_byte_ranges(words.values, words.offsets[:-1], words.lengths)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range in vectorized 8-byte chunks, falling back to xxHash for long ranges."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = splitmix64_mix(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending_rows = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        chunks = uint64_view[starts[pending_rows] + offset] & _LOW_BYTE_MASKS.take(
            lengths[pending_rows] - offset, mode="clip"
        )
        hashes[pending_rows] = splitmix64_mix(hashes[pending_rows] + chunks)
        pending_rows = pending_rows[lengths[pending_rows] > offset + 8]
    for row in pending_rows:
        hashes[row] = xxh3_64_intdigest(
            padded[starts[row] : starts[row] + lengths[row]]
        )
    return hashes


class WordCache:
    """Encodes texts word by word, using a bounded per-task cache of each word's token ids."""

    def __init__(self, encode_words: Callable[[Ragged], Ragged]):
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: Ragged, split_offsets: np.ndarray) -> Ragged:
        """Return each text's token ids. No token may span a byte offset in ``split_offsets``."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        cache_rows = self._rows_of(words.dictionary)[words.indices.to_numpy()]
        return self._ids.take(cache_rows).regrouped(
            np.searchsorted(boundaries, texts.offsets)
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        if len(self._ids.values) > _MAX_CACHED_IDS:
            self._forget()
        word_bytes = words.to_numpy(zero_copy_only=False)
        cache_rows = np.fromiter(
            map(self._rows.get, word_bytes, repeat(-1)), np.int64, len(word_bytes)
        )
        cache_misses = np.flatnonzero(cache_rows < 0)
        if len(cache_misses):
            cache_rows[cache_misses] = len(self._rows) + np.arange(len(cache_misses))
            self._rows.update(
                zip(
                    word_bytes[cache_misses],
                    cache_rows[cache_misses].tolist(),
                    strict=True,
                )
            )
            token_ids, offsets = self._encode_words(
                Ragged.of_bytes(words.take(cache_misses))
            )
            self._ids = Ragged(
                np.concatenate([self._ids.values, token_ids]),
                np.concatenate(
                    [self._ids.offsets, self._ids.offsets[-1] + offsets[1:]]
                ),
            )
        return cache_rows

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))
