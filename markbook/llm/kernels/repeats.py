"""Byte-level steps of suffix array deduplication: minimizer segmentation and duplicate search.

A *window* is a substring of the minimum duplicate length, identified by its start offset.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from markbook.llm.kernels.batches import flatten_bytes, sizes_to_offsets, split_batches
from markbook.llm.kernels.induced_sort import compute_permuted_lcp, build_suffix_array

# Number of windows per block when processing long texts.
BLOCK_WINDOWS = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _find_minimizers(hashes: np.ndarray, choices: int) -> tuple[np.ndarray, ...]:
    """Find runs of windows sharing a minimum hash, flagging runs in which that hash recurs."""
    min_hashes, covered = hashes, 1
    while covered < choices:
        step = min(covered, choices - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    continues_run = np.concatenate(([False], min_hashes[1:] == min_hashes[:-1]))
    starts = np.flatnonzero(~continues_run)
    recurs = np.logical_or.reduceat(
        continues_run & (hashes[choices - 1 :] == min_hashes), starts
    )
    return (
        min_hashes[starts].view(np.int64),
        recurs,
        starts,
        np.append(starts[1:], len(min_hashes)),
    )


def anchored_segments(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split the windows of each ``text`` into segments that share an ``anchor``.

    A window's anchor is its minimizer: the minimum rolling hash of its ``choices`` equal-length
    substrings. It depends only on the window's content, so identical windows have the same anchor.
    """
    width = length - choices + 1
    block_bytes = BLOCK_WINDOWS + length - 1
    powers = _powers(_HASH_BASE, block_bytes)
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), block_bytes)
    for batch in split_batches(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        segments = []
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            for block_start in range(0, end - start - length + 1, BLOCK_WINDOWS):
                block = data[start:end][block_start : block_start + block_bytes]
                sums = np.zeros(len(block) + 1, np.uint64)
                np.cumsum(block * powers[: len(block)], out=sums[1:])
                hashes = (sums[width:] - sums[:-width]) * inverse_powers[
                    : len(sums) - width
                ]
                anchors, recurs, starts, ends = _find_minimizers(hashes, choices)
                rows = np.full(len(anchors), row)
                segments.append(
                    (rows, anchors, recurs, block_start + starts, block_start + ends)
                )
        if segments:
            rows, *columns = map(np.concatenate, zip(*segments))
            names = ["doc", "anchor", "recurs", "start", "end"]
            yield pa.record_batch([batch["doc"].take(rows), *columns], names)


def find_repeated_windows(
    chunks: list[bytes], length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Build a shard's suffix array and yield two window masks per chunk.

    The first marks windows duplicated in the shard, the second one copy of each distinct window.
    """
    offsets = sizes_to_offsets([len(chunk) + 1 for chunk in chunks])
    text = np.frombuffer(b"\0".join([*chunks, b""]), np.uint8).astype(np.uint16) + 2
    text[offsets[1:] - 1] = 1
    text[-1] = 0
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_canonical = lcp < length
    is_repeated = ~is_canonical
    is_repeated[predecessors[~is_canonical]] = True
    for start, end in pairwise(offsets.tolist()):
        yield is_repeated[start : end - length], is_canonical[start : end - length]


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[dict]]:
    """Pack sorted chunks into shards without splitting a ``group``."""
    rows = (
        row
        for batch in split_batches(batches, "bytes", shard_bytes)
        for row in batch.to_pylist()
    )
    shard, used_bytes = [], 0
    for _, group_rows in groupby(rows, itemgetter("group")):
        group = list(group_rows)
        group_bytes = sum(len(row["bytes"]) for row in group)
        if shard and used_bytes + group_bytes > shard_bytes:
            yield shard
            shard, used_bytes = [], 0
        shard += group
        used_bytes += group_bytes
    if shard:
        yield shard


def search_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int, result: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """For each chunk (``stretch``), find the byte ``spans`` of windows duplicated in its shard.

    Chunks of a ``divided`` group also get ``excerpts``. Together these contain each distinct window
    in the shard once, so they can be compared against the group's other shards.
    """

    def mask_to_spans(window_mask: np.ndarray) -> list[tuple[int, int]]:
        edges = np.flatnonzero(
            np.diff(window_mask, prepend=False, append=False)
        ).tolist()
        return [
            (start, end + length - 1) for start, end in zip(edges[::2], edges[1::2])
        ]

    def extract_excerpts(
        row: dict, is_canonical: np.ndarray
    ) -> list[tuple[int, bytes]]:
        spans = mask_to_spans(is_canonical) if row["divided"] else []
        return [(start, row["bytes"][start:end]) for start, end in spans]

    for shard in _build_shards(batches, shard_bytes):
        is_repeated, is_canonical = zip(
            *find_repeated_windows([row["bytes"] for row in shard], length)
        )
        columns = {
            "stretch": [row["stretch"] for row in shard],
            "spans": list(map(mask_to_spans, is_repeated)),
            "excerpts": list(map(extract_excerpts, shard, is_canonical)),
        }
        yield pa.record_batch(columns, result)
