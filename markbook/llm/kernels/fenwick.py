"""Locate unit boundaries in UTF-8 text using a Fenwick tree over fixed-size blocks.

A *unit* is a sequence of ASCII letters or any other single code point. For the tree, see Fenwick,
"A new data structure for cumulative frequency tables", 1994.
"""

import numpy as np

UNITS, CODE_POINTS = 0, 1


class FenwickTree:
    """Prefix sums over multiple counts per block. All queries are vectorized."""

    def __init__(self, counts: np.ndarray) -> None:
        # Node i (1-based) stores the sum of the blocks in (i - lowbit(i), i].
        self._nodes = np.pad(counts.astype(np.int64), [(1, 0), (0, 0)])
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def totals(self, n_blocks: np.ndarray) -> np.ndarray:
        """Return the prefix sums over the first ``n_blocks`` blocks."""
        prefix_sums = self._nodes[n_blocks]
        while (n_blocks := n_blocks & (n_blocks - 1)).any():
            prefix_sums += self._nodes[n_blocks]
        return prefix_sums

    def descend(self, column: int, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and sums of the longest prefix whose ``column`` sum is within each limit."""
        n_blocks = np.zeros(len(limits), np.int64)
        prefix_sums = self._nodes[n_blocks]
        for step in reversed(self._steps):
            next_sums = prefix_sums + self._nodes.take(
                n_blocks + step, axis=0, mode="clip"
            )
            can_advance = (n_blocks + step < len(self._nodes)) & (
                next_sums[:, column] <= limits
            )
            n_blocks[can_advance] += step
            prefix_sums[can_advance] = next_sums[can_advance]
        return n_blocks, prefix_sums


class UnitIndex:
    """Unit and code point index over the texts concatenated in ``data``, delimited by ``offsets``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, block_bytes: int) -> None:
        n_blocks = len(data) // block_bytes + 1
        is_start = np.zeros((2, n_blocks * block_bytes), bool)
        is_start[:, : len(data)] = data & 0xC0 != 0x80
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_start[UNITS, 1 : len(data)] &= ~(is_letter[1:] & is_letter[:-1])
        # Units never cross text boundaries, and the end of the last text is also a boundary.
        is_start[UNITS, offsets] = True
        self._begins = is_start.reshape(2, n_blocks, block_bytes)
        self._tree = FenwickTree(np.count_nonzero(self._begins, axis=2).T)
        self._block_bytes = block_bytes

    def counts_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        block_ids, local_offsets = np.divmod(byte_offsets, self._block_bytes)
        return self._tree.totals(block_ids) + self._counts_inside(
            block_ids, local_offsets
        )

    def boundaries(self, n_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point offsets at the end of the first ``n_units`` units."""
        block_ids, prefix_sums = self._tree.descend(UNITS, n_units)
        cumulative_units = self._begins[UNITS, block_ids].cumsum(axis=1, dtype=np.int32)
        local_offsets = (
            cumulative_units > (n_units - prefix_sums[:, UNITS])[:, None]
        ).argmax(axis=1)
        counts = prefix_sums + self._counts_inside(block_ids, local_offsets)
        return block_ids * self._block_bytes + local_offsets, counts[:, CODE_POINTS]

    def _counts_inside(
        self, block_ids: np.ndarray, local_offsets: np.ndarray
    ) -> np.ndarray:
        is_before = np.arange(self._block_bytes) < local_offsets[:, None]
        return np.count_nonzero(self._begins[:, block_ids] & is_before, axis=2).T
