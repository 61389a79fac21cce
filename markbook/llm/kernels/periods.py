"""Find periodic runs (maximal repetitions) of any period in a text."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Run(NamedTuple):
    """A maximal substring with the given ``period``, spanning at least two full periods."""

    start: int
    end: int
    period: int


def _longest_match_length(matches: Callable[[int], bool], limit: int) -> int:
    """Return the longest matching length up to ``limit``.

    Uses exponential search so that the runtime scales with the result rather than the limit.
    """
    bound = 1
    while bound < limit and matches(bound):
        bound *= 2
    return bisect_left(
        range(1, min(bound, limit) + 1), True, key=lambda size: not matches(size)
    )


def _extend_run(text: str, left: int, right: int) -> Run:
    backward = _longest_match_length(
        lambda n: text[left - n : left] == text[right - n : right], left
    )
    forward = _longest_match_length(
        lambda n: text.startswith(text[left : left + n], right), len(text) - right
    )
    return Run(left - backward, right + forward, right - left)


def _find_block_repeats(
    text: str, size: int, runs: list[Run]
) -> Iterator[tuple[int, int]]:
    """Yield (block start, match start) for blocks that recur two to four times ``size`` later.

    Skip matches inside a known shorter-period run, as they only give multiples of that period.
    """
    run_end_by_block = {
        start: run.end
        for run in sorted(runs)
        if run.period <= size
        for start in range(run.start + -run.start % size, run.end - size + 1, size)
    }
    for start in range(0, len(text) - 3 * size + 1, size):
        block = text[start : start + size]
        match_start = max(start + 2 * size - 1, run_end_by_block.get(start, 0) - size)
        while (
            match_start := text.find(block, match_start + 1, start + 5 * size - 1)
        ) >= 0:
            yield start, match_start


def find_periodic_runs(text: str) -> list[Run]:
    """Return all runs with their minimal periods, sorted by start offset.

    A run's first period contains an aligned block of a quarter to half its length. Searching for
    repeated blocks at doubling sizes therefore finds every run in near-linear time.
    """
    runs = [Run(*match.span(), 1) for match in re.finditer(r"(?s)(.)\1++", text)]
    checked_until: dict[int, int] = {}
    for level in range((len(text) // 4).bit_length()):
        for start, match_start in _find_block_repeats(text, 1 << level, runs):
            if match_start >= checked_until.get(match_start - start, 0):
                run = _extend_run(text, start, match_start)
                checked_until[run.period] = run.end
                unit = text[start:match_start]
                if (
                    run.end - run.start >= 2 * run.period
                    and unit not in (unit + unit)[1:-1]
                ):
                    runs.append(run)
    return sorted(runs)
