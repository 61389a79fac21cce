"""Deficit round-robin scheduling over token queues, computable from any offset.

In each round, every queue adds its quantum to its deficit and sends as many full token packets as
the deficit allows. The remainder carries over (Shreedhar and Varghese, "Efficient fair queuing
using deficit round-robin", 1996).

Documents can be split anywhere, so after ``r`` quanta a queue has sent all the full packets they
cover and keeps the remainder as its deficit. A token's round therefore depends only on its offset
in its own queue, and a task can derive the deficits of earlier partitions without waiting for them
or reading any other queue.
"""

from typing import NamedTuple

import numpy as np

from markbook.llm.kernels.batches import concat_ranges


class TokenSlices(NamedTuple):
    """Slices of ``length`` tokens at offset ``start`` of the input indexed by ``whole``.

    ``number`` is the round or window number of each slice.
    """

    whole: np.ndarray
    start: np.ndarray
    length: np.ndarray
    number: np.ndarray


def turns(
    offsets: np.ndarray, token_counts: np.ndarray, quantum: np.ndarray, packet_size: int
) -> TokenSlices:
    """Split documents into per-round slices, given their queue offsets and token counts."""
    first_packet = offsets // packet_size + 1
    last_packet = (offsets + token_counts - 1) // packet_size + 1
    first_round = np.ceil(first_packet * packet_size / quantum).astype(np.int64)
    last_round = np.ceil(last_packet * packet_size / quantum).astype(np.int64)
    # A queue sends in every round or, if its quantum is less than a packet, one packet at a time.
    counts = np.minimum(last_round - first_round, last_packet - first_packet) + 1
    rows = np.repeat(np.arange(len(offsets)), counts)
    slice_indices = concat_ranges(counts)
    packet_rounds = np.ceil(
        (first_packet[rows] + slice_indices) * packet_size / quantum[rows]
    ).astype(np.int64)
    rounds = np.maximum(first_round[rows] + slice_indices, packet_rounds)
    tokens_sent = (rounds * quantum[rows]).astype(np.int64) // packet_size * packet_size
    ends = np.clip(tokens_sent - offsets[rows], 0, token_counts[rows])
    ends[counts.cumsum() - 1] = token_counts
    starts = np.where(slice_indices == 0, 0, np.roll(ends, 1))
    return TokenSlices(
        *(column[ends > starts] for column in (rows, starts, ends - starts, rounds))
    )


def split_at_window_boundaries(
    offsets: np.ndarray, length: np.ndarray, window_size: int
) -> TokenSlices:
    """Split token slices at window boundaries, given their output stream offsets and lengths."""
    counts = (offsets + length - 1) // window_size - offsets // window_size + 1
    rows = np.repeat(np.arange(len(offsets)), counts)
    window_ids = offsets[rows] // window_size + concat_ranges(counts)
    starts = np.maximum(window_ids * window_size - offsets[rows], 0)
    ends = np.minimum((window_ids + 1) * window_size - offsets[rows], length[rows])
    return TokenSlices(rows, starts, ends - starts, window_ids)
