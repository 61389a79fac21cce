"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash", 2020).

A set's hashes are bucketed by their leading bits. Each bucket's register encodes its minimum hash
in 15 bits: the leading-zero count plus one, followed by the mantissa bits after the leading one.
Sketches are densified by filling each empty bucket with the negated register of another, so LSH
banding also works for small sets (Shrivastava, "Optimal densification for fast and accurate minwise
hashing").
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from markbook.llm.kernels.batches import sizes_to_offsets, split_batches

BUCKET_BITS = 8
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_MAX_ZEROS = 30
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BATCH_SIZE = 1000


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    A text with at least one but fewer than ``width`` words forms a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles ^= shingles >> 29
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _MULTIPLIER
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def _build_densification_order() -> np.ndarray:
    """Return a deterministic pseudorandom probe order for each bucket, one row per attempt."""
    sort_keys = np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)
    for _ in range(3):
        sort_keys = (sort_keys ^ sort_keys >> 29) * _MULTIPLIER
    return sort_keys.reshape(REGISTERS, REGISTERS).argsort(axis=0)


def compute_registers(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per shingle set. Empty sets produce all zeros."""
    lower_bounds = np.arange(REGISTERS, dtype=np.uint64) << 64 - BUCKET_BITS
    min_hashes = np.tile(~lower_bounds, (len(shingle_sets), 1))
    for row, shingles in zip(min_hashes, shingle_sets):
        if len(shingles):
            shingles.take(shingles.searchsorted(lower_bounds), mode="clip", out=row)
    occupied = (min_hashes ^ lower_bounds) >> 64 - BUCKET_BITS == 0
    fraction, exponent = np.frexp(((min_hashes << BUCKET_BITS) >> 11 | 1) / 2.0**53)
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    raw_registers = (
        np.minimum(-exponent, _MAX_ZEROS) + 1 << MANTISSA_BITS | mantissa
    ) * occupied

    registers = raw_registers.astype(np.int16)
    rows, buckets = np.nonzero(~occupied & occupied.any(axis=1, keepdims=True))
    for source_buckets in _build_densification_order():
        fill_values = raw_registers[rows, source_buckets[buckets]]
        registers[rows, buckets] = -fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return registers


def _described(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    shingle_sets = [hash_shingles(text or b"", width) for text in texts.to_pylist()]
    sizes = list(map(len, shingle_sets))
    registers = pa.FixedSizeListArray.from_arrays(
        compute_registers(shingle_sets).ravel(), REGISTERS
    )
    shingles = np.concatenate(shingle_sets).view(np.int64)
    return {
        "size": pa.array(sizes, pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "registers": registers.cast(pa.list_(pa.int16())),
        "shingles": pa.ListArray.from_arrays(sizes_to_offsets(sizes), shingles),
    }


def describe_texts(
    batches: Iterable[pa.RecordBatch], width: int, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Shingle and sketch the binary ``text`` column, yielding batches of the given ``columns``.

    ``columns`` may include input columns and the derived shingle set columns ``size``, ``digest``,
    ``registers`` and ``shingles``.
    """
    for batch in split_batches(batches, "text"):
        for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
            chunk = batch.slice(offset, _TEXT_BATCH_SIZE)
            arrays = dict(zip(chunk.schema.names, chunk.columns)) | _described(
                chunk["text"], width
            )
            yield pa.record_batch({name: arrays[name] for name in columns})
