"""What a task does to rate the athletes of an event whose race entries it holds."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _factorize_keys(
    rows: pa.Table, key: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct key, and the number of each row's key. Null is a value."""
    numbers = np.zeros(len(rows), np.int64)
    for name in key:
        values = pc.unique(rows[name])
        widened = numbers * len(values) + pc.index_in(rows[name], values).to_numpy()
        _, firsts, numbers = np.unique(widened, return_index=True, return_inverse=True)
    return firsts, numbers


def rate_event(entries: pa.Table, iterations: int, damping: float) -> pa.Table:
    """The ``wins``, ``losses`` and ``strength`` of each athlete who beat or lost to another."""
    first_entries, athlete = _factorize_keys(entries, ["competitor", "dob"])
    _, race = _factorize_keys(entries, ["venue", "date", "heat"])
    place = entries["place"].to_numpy()
    slot = race * (int(place.max()) + 1) + place
    order = np.argsort(slot)
    athlete, race, slot = athlete[order], race[order], slot[order]

    # In this order, those whom an entry beat run from the end of its place to the end of its race.
    slot_end, race_end = (np.searchsorted(key, key, "right") for key in (slot, race))
    ahead = np.searchsorted(slot, slot) - np.searchsorted(race, race)
    wins, losses = (
        np.bincount(athlete, n).astype(np.int64) for n in (race_end - slot_end, ahead)
    )
    is_rated = wins + losses > 0
    strength = even_share = is_rated / max(is_rated.sum(), 1)
    for _ in range(iterations):
        stakes = (strength / np.maximum(losses, 1))[athlete] * (ahead > 0)
        paid = np.concatenate([[0], np.cumsum(stakes)])
        won = np.bincount(athlete, paid[race_end] - paid[slot_end])
        pool = strength[losses == 0].sum()
        strength = (1 - damping) * even_share + damping * (won + pool * even_share)

    athletes = entries.select(["event_no", "competitor", "dob"]).take(first_entries)
    for name, values in {"wins": wins, "losses": losses, "strength": strength}.items():
        athletes = athletes.append_column(name, pa.array(values))
    return athletes.filter(is_rated)
