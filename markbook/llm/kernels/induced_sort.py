"""Suffix arrays by induced sorting (SA-IS) and permuted longest common prefix (LCP) arrays.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", 2009,
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009. A text is an
array of small non-negative integers terminated by a unique 0 sentinel.
"""

import numpy as np

from markbook.llm.kernels.batches import concat_ranges, sizes_to_offsets

_EMPTY = -1
_COMPARISON_BATCH_SIZE = 1 << 18


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)

    sorted_starts = _induce(
        text, is_s_type, lms_starts[np.argsort(text[lms_starts], kind="stable")]
    )
    sorted_starts = sorted_starts[is_lms[sorted_starts]]
    reduced_text = _rank_lms_substrings(text, lms_starts, sorted_starts)
    if int(reduced_text.max()) + 1 < len(reduced_text):
        sorted_starts = lms_starts[build_suffix_array(reduced_text)]
    return _induce(text, is_s_type, sorted_starts)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, those smaller than the next suffix.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each leftmost S-type (LMS) substring."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    lms_indices = lms_indices[sorted_lms]
    lengths = np.append(np.diff(lms_starts) + 1, 1)[lms_indices]
    differs = np.concatenate(([False], lengths[1:] != lengths[:-1]))
    ties = np.flatnonzero(~differs)[1:]
    lcp = _compute_lcp_lengths(
        text, sorted_lms[ties], sorted_lms[ties - 1], lengths[ties]
    )
    differs[ties] = lcp < lengths[ties]
    ranks = np.cumsum(differs)
    reduced_text = np.empty(len(lms_starts), np.min_scalar_type(ranks[-1]))
    reduced_text[lms_indices] = ranks
    return reduced_text


def _induce(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type and then S-type suffixes from the sorted LMS suffixes."""
    sizes = np.bincount(text)
    symbols = text[sorted_lms]
    slots = (np.cumsum(sizes - np.bincount(symbols, minlength=len(sizes))))[symbols]
    slots += np.arange(len(sorted_lms))
    suffix_array = np.full(len(text), _EMPTY, np.int32)
    suffix_array[slots] = sorted_lms
    _fill_bucket_heads(suffix_array, text, ~is_s_type, sizes_to_offsets(sizes))
    suffix_array[slots[1:]] = _EMPTY
    # Reversing the alphabet and the array lets the S-type pass reuse the L-type logic.
    _fill_bucket_heads(
        suffix_array[::-1], text.max() - text, is_s_type, sizes_to_offsets(sizes[::-1])
    )
    return suffix_array


def _fill_bucket_heads(
    suffix_array: np.ndarray,
    text: np.ndarray,
    type_mask: np.ndarray,
    bucket_offsets: np.ndarray,
) -> None:
    """Scan ``suffix_array``, inserting each predecessor in ``type_mask`` at its bucket head.

    Consecutive buckets are processed together as long as none induces suffixes into another. Runs
    of one symbol induce into their own bucket, so they are inserted in full when it is reached.
    """
    alphabet_size = len(bucket_offsets) - 1
    heads = bucket_offsets[:-1].copy()

    def insert_suffixes(suffixes: np.ndarray) -> None:
        symbols = text[suffixes]
        sort_order = symbols.argsort(kind="stable")
        symbols = symbols[sort_order]
        slots = heads[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
        suffix_array[slots] = suffixes[sort_order]
        heads[symbols] = slots + 1

    # Lookup tables indexed by suffix array entries have a trailing padding entry for _EMPTY (-1).
    in_run = type_mask[:-1] & (text[:-1] == text[1:])
    can_induce = np.concatenate(([False], type_mask[:-1] & ~in_run, [False]))
    run_edges = np.flatnonzero(np.diff(in_run, prepend=False, append=False))
    offset_in_run = np.zeros(len(text) + 1, np.int32)
    offset_in_run[run_edges[1::2]] = run_edges[1::2] - run_edges[::2]
    cumulative_runs = sizes_to_offsets(
        np.bincount(text[run_edges[::2]], minlength=alphabet_size)
    )

    max_source_bucket = np.zeros(alphabet_size, text.dtype)
    np.maximum.at(
        max_source_bucket, text[:-1][can_induce[1:-1]], text[1:][can_induce[1:-1]]
    )
    max_source_bucket = np.maximum.accumulate(max_source_bucket).astype(np.int64)

    start = 0
    while start < alphabet_size:
        end = max(start + 1, int(max_source_bucket.searchsorted(start)))
        block = suffix_array[bucket_offsets[start] : bucket_offsets[end]]
        if cumulative_runs[end] > cumulative_runs[start]:
            run_ends = block[offset_in_run[block] > 0]
            depths = concat_ranges(offset_in_run[run_ends]) + 1
            run_suffixes = np.repeat(run_ends, offset_in_run[run_ends]) - depths
            insert_suffixes(run_suffixes[depths.argsort(kind="stable")])
        insert_suffixes(block[can_induce[block]] - 1)
        start = end


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, capped at its entry in ``limits``."""
    lcp = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        stride = max(1, min(offset, _COMPARISON_BATCH_SIZE // len(active)))
        steps = np.arange(offset, offset + stride, dtype=np.int32)[:, None]
        equal = text.take(left + steps, mode="clip") == text.take(
            right + steps, mode="clip"
        )
        matched = (
            np.logical_and.accumulate(equal).sum(axis=0) if stride > 1 else equal[0]
        )
        lcp[active] = offset + matched
        offset += stride
        unresolved = np.flatnonzero((matched == stride) & (limits[active] > offset))
        active = active[unresolved]
        left = left[unresolved]
        right = right[unresolved]
    return np.minimum(lcp, limits)


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their LCP length, in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position. Only the remaining (irreducible) values require direct comparison.
    """
    size = len(text)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    starts = np.arange(size, dtype=np.int32)
    irreducible = starts[np.roll(text, 1) != text[predecessors - 1]]
    prev_starts = predecessors[irreducible]
    limits = size - 1 - np.maximum(irreducible, prev_starts)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _compute_lcp_lengths(
        text, irreducible, prev_starts, limits
    )
    return predecessors, np.maximum.accumulate(match_ends) - starts
