"""Intern the word n-grams of a batch of texts in an open-addressing hash table."""

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash

from markbook.llm.kernels.batches import flatten_bytes

_SPACE = ord(" ")
# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class NgramTable:
    """Hash table that assigns each distinct n-gram a slot in ``buckets`` and ``counts``.

    ``slots`` maps each occurrence to its slot. Lookups use linear probing on the xxhash64 key and
    also compare the n-gram bytes. Each bucket is therefore computed once per distinct n-gram, and
    hash collisions affect performance but not correctness.
    """

    def __init__(self, ngrams: list[bytes], bucket_count: int) -> None:
        self._ngrams = np.fromiter(ngrams, object, len(ngrams))
        capacity = 2 << len(ngrams).bit_length()
        self._keys = np.zeros(capacity, np.uint64)
        self._holders = np.full(capacity, -1, np.int32)
        self.slots = self._intern(
            np.fromiter(map(xxhash.xxh64_intdigest, ngrams), np.uint64)
        )
        self.counts = np.bincount(self.slots, minlength=capacity)
        used_slots = np.flatnonzero(self.counts)
        checksums = np.fromiter(
            map(crc32, self._ngrams[self._holders[used_slots]]), np.int64
        )
        self.buckets = np.zeros(capacity, np.int64)
        self.buckets[used_slots] = checksums % bucket_count

    def _intern(self, keys: np.ndarray) -> np.ndarray:
        """Assign slots by vectorized probing. If several keys hit a free slot, one is inserted."""
        mask = len(self._keys) - 1
        slots = keys.view(np.int64) & mask
        pending = np.arange(len(keys))
        while len(pending):
            probed_slots = slots[pending]
            is_free = self._holders[probed_slots] < 0
            claimed_slots = probed_slots[is_free]
            self._holders[claimed_slots] = pending[is_free]
            self._keys[claimed_slots] = keys[self._holders[claimed_slots]]
            is_match = self._keys[probed_slots] == keys[pending]
            stored_indices = self._holders[probed_slots[is_match]]
            is_match[is_match] = (
                self._ngrams[stored_indices] == self._ngrams[pending[is_match]]
            )
            pending = pending[~is_match]
            slots[pending] = (slots[pending] + 1) & mask
        return slots


class NgramOccurrences(NamedTuple):
    """N-grams and their source row indices. The first ``words`` entries are unigrams."""

    ngrams: list[bytes]
    rows: np.ndarray
    words: int


def iter_ngram_occurrences(
    texts: pa.Array, max_words: int, block_bytes: int
) -> Iterator[NgramOccurrences]:
    """Yield all n-grams of 1 to ``max_words`` words, in blocks to bound memory on long texts."""
    data, offsets = flatten_bytes(texts)
    normalized = (
        np.insert(data, offsets, _SPACE).tobytes().translate(_NORMALIZATION_TABLE)
    )
    text_ends = offsets[1:] + np.arange(1, len(offsets))
    words, rows, start = [], np.empty(0, np.int64), 0
    while start < len(normalized) - 1:
        end = normalized.index(b" ", min(start + block_bytes, len(normalized) - 1))
        is_space = np.frombuffer(normalized, np.uint8, end - start, start) == _SPACE
        word_starts = start + 1 + np.flatnonzero(is_space[:-1] & ~is_space[1:])
        ngrams = normalized[start:end].split()
        ngram_rows = [np.searchsorted(text_ends, word_starts)]
        # An n-gram belongs to the block of its last word, so carry over the preceding words.
        overlap = min(max_words - 1, len(words))
        words = words[len(words) - overlap :] + ngrams
        rows = np.concatenate([rows[len(rows) - overlap :], ngram_rows[0]])
        for size in range(2, min(max_words, len(words)) + 1):
            first_word = max(0, overlap - size + 1)
            last_word_rows = rows[first_word + size - 1 :]
            is_same_row = rows[first_word : 1 - size] == last_word_rows
            windows = zip(*(words[first_word + offset :] for offset in range(size)))
            ngrams += map(b" ".join, compress(windows, is_same_row.tolist()))
            ngram_rows.append(last_word_rows[is_same_row])
        yield NgramOccurrences(ngrams, np.concatenate(ngram_rows), len(word_starts))
        start = end
