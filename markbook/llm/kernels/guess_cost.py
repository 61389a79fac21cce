"""Estimate the guesses needed to find a value from its minimum-cost split into common patterns.

Based on Wheeler, "Low-budget password strength estimation", 2016. Costs are log10 guess counts, so
segment costs are additive. The attacker is assumed to try every repeat or keyboard walk length that
fits in the value. The cost of such a segment is therefore independent of its end position, so only
the cheapest active one is tracked and values of any length can be scored without truncation.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import inf, log10

from markbook.llm.kernels.periods import find_periodic_runs

# Penalty for each segment after the first, which could be any of the five pattern types.
_SEGMENT_COST = log10(5)

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_COORDINATES = {
    key: complex(2 * column + row, row)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {2, -2, 1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j}

# Map leetspeak digits and symbols back to letters.
_LEET_TRANSLATION = str.maketrans("013457@$!", "oieastasi")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH_PATTERN = f"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
# Date formats and the number of possible dates in each.
_DATE_PATTERNS = (
    (re.compile(_YEAR), 200),
    (re.compile(f"{_DAY_AND_MONTH_PATTERN}[-/._]?[0-9]{{2}}"), 366 * 100),
    (re.compile(f"{_DAY_AND_MONTH_PATTERN}[-/._]?{_YEAR}"), 366 * 200),
    (re.compile(f"{_YEAR}[-/._]?{_DAY_AND_MONTH_PATTERN}"), 366 * 200),
)

_MIN_WORD_LENGTH = 3
_TURN_COST = log10(len(_ADJACENT_KEY_OFFSETS))

# The cumulative cost of a prefix and the start offset of its last segment.
SegmentStart = tuple[float, int]
_NO_SEGMENT_START: SegmentStart = (inf, 0)


def character_cost(character: str) -> float:
    """Return the brute-force cost of one character based on its class: digit, letter or symbol."""
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


class RankedDictionary:
    """Dictionary of lowercase words, where a word's rank is the number of guesses it takes."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._ranks = {
            word: rank for word, rank in ranks.items() if len(word) >= _MIN_WORD_LENGTH
        }
        self._heads = {
            form[:_MIN_WORD_LENGTH]
            for word in self._ranks
            for form in (word, word[::-1])
        }
        self.longest = max(map(len, self._ranks), default=0)

    def cost(self, word: str) -> float:
        """Return a word's cost, allowing reversed, case and leetspeak variants; inf if unknown."""
        ranks, lower = self._ranks, word.lower()
        variant_rank = min(
            ranks.get(lower.translate(_LEET_TRANSLATION), inf),
            ranks.get(lower[::-1], inf),
        )
        guesses = min(ranks.get(lower, inf), 4 * variant_rank)
        if word != lower:
            guesses *= (
                2 if word in (lower.capitalize(), lower.upper()) else 2 ** len(word)
            )
        return log10(guesses)

    def words_at(self, value: str, start: int) -> Iterator[tuple[int, float]]:
        """Yield the end offset and cost of each candidate word beginning at ``start``."""
        prefix = value[start : start + _MIN_WORD_LENGTH].lower()
        if prefix in self._heads or prefix.translate(_LEET_TRANSLATION) in self._heads:
            ends = range(
                start + _MIN_WORD_LENGTH, min(start + self.longest, len(value)) + 1
            )
            yield from ((end, self.cost(value[start:end])) for end in ends)


def match_dates_at(value: str, start: int) -> Iterator[tuple[int, float]]:
    """Yield the end offset and cost of each date beginning at ``start``."""
    if value[start].isdigit():
        matches = (
            (pattern.match(value, start), count) for pattern, count in _DATE_PATTERNS
        )
        yield from ((match.end(), log10(count)) for match, count in matches if match)


def key_step(first: str, second: str) -> complex | None:
    """Return the direction from one key to another, or None if they are not adjacent."""
    step = _KEY_COORDINATES.get(second, inf) - _KEY_COORDINATES.get(first, inf)
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _iter_repeat_periods(value: str) -> Iterator[list[int]]:
    """Yield, for each position, the periods of the tandem repeats that start there."""
    pending_runs, active_runs = find_periodic_runs(value)[::-1], []
    for position in range(len(value)):
        while pending_runs and pending_runs[-1].start == position:
            active_runs.append(pending_runs.pop())
        active_runs = [
            run for run in active_runs if position + 2 * run.period <= run.end
        ]
        yield [run.period for run in active_runs]


def find_min_cost_segmentation(
    value: str, dictionary: RankedDictionary
) -> tuple[float, list[str]]:
    """Return a value's minimum cost and the pattern types in its optimal segmentation."""
    length = len(value)
    brute_force_costs = [0.0, *accumulate(map(character_cost, value))]
    steps = [*map(key_step, value, value[1:]), None, None]
    # DP table of (minimum cost, last segment start, last segment type) for each prefix.
    best = [(0.0, 0, "")] + [(inf, 0, "")] * length
    brute_force = _NO_SEGMENT_START
    walk = _NO_SEGMENT_START
    repeats = {}

    def relax(end: int, segment: SegmentStart, cost: float, kind: str) -> SegmentStart:
        best[end] = min(best[end], (segment[0] + cost, segment[1], kind))
        return segment[0] + cost, segment[1]

    for start, periods in enumerate(_iter_repeat_periods(value)):
        prefix_cost = best[start][0] + (_SEGMENT_COST if start else 0)
        new_segment = (prefix_cost, start)
        brute_force = relax(
            start + 1,
            min(brute_force, new_segment),
            character_cost(value[start]),
            "brute_force",
        )
        for end, cost in dictionary.words_at(value, start):
            relax(end, new_segment, cost, "word")
        for end, cost in match_dates_at(value, start):
            relax(end, new_segment, cost, "date")
        if steps[start] and steps[start + 1]:
            walk = min(
                walk,
                (
                    prefix_cost + log10(len(_KEY_COORDINATES) * length) + _TURN_COST,
                    start,
                ),
            )
            turn_cost = _TURN_COST * (steps[start] != steps[start + 1])
            walk = relax(start + 3, walk, turn_cost, "keyboard_walk")
        else:
            walk = _NO_SEGMENT_START
        for period in periods:
            unit_end = start + period
            unit_cost = brute_force_costs[unit_end] - brute_force_costs[start]
            if period <= dictionary.longest:
                unit_cost = min(unit_cost, dictionary.cost(value[start:unit_end]))
            new_repeat = (prefix_cost + unit_cost + log10(length // period), start)
            best_repeat = min(
                repeats.pop((start, period), _NO_SEGMENT_START), new_repeat
            )
            repeats[unit_end, period] = relax(
                unit_end + period, best_repeat, 0, "repeat"
            )

    kinds, end = [], length
    while end:
        _, end, kind = best[end]
        kinds.append(kind)
    return best[-1][0], kinds[::-1]
