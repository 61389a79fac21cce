"""Test athlete comparisons on synthetic career data."""

import math
from random import Random

import pytest

from markbook.analytics import scouting
from tests.support import assert_same_rows, collect_sorted_rows, make_valid_df

pytestmark = pytest.mark.usefixtures("spark")


def make_career(name: str, first_year: int, *scores: int | None) -> list[dict]:
    """Build one result per year, starting at age 20. A score of None skips that year."""
    athlete = {"competitor": name, "dob": f"1 JAN {first_year - 20}"}
    return [
        athlete | {"date": f"1 JUN {year}", "result_score": str(score)}
        for year, score in enumerate(scores, start=first_year)
        if score is not None
    ]


def test_gain_at_threshold_or_across_gap_year_is_not_flagged():
    gains = [-10, 0, 0, 5, 5, 10, 10, 25, 26]
    rows = [
        row
        for n, gain in enumerate(gains)
        for row in make_career(f"A{n}", 2020, 900, 900 + gain)
    ]
    flagged_df = scouting.find_unusual_improvements(
        make_valid_df(*rows, *make_career("B", 2019, 100, None, 999))
    )
    assert collect_sorted_rows(
        flagged_df, "competitor", "gain", "peers", "gain_limit"
    ) == [("A8", 26, 9, 25.0)]


def test_comparable_athletes_match_brute_force_nearest_neighbors():
    rng = Random(1)
    careers = {
        f"A{n}": (
            rng.randrange(2012, 2018),
            [rng.randrange(900, 1000) for _ in range(3)],
        )
        for n in range(150)
    }
    careers |= {f"Twin{n}": (2012 + n % 4, [950] * 3) for n in range(20)}
    careers |= {"First": (2011, [930] * 3), "Far": (2018, [700] * 3)}
    rows = [
        row
        for name, (year, scores) in careers.items()
        for row in make_career(name, year, *scores)
    ]
    comeback_rows = make_career("First", 2011, None, None, None, None, 1111)
    matches = scouting.find_comparable_athletes(
        make_valid_df(*rows, *comeback_rows)
    ).collect()

    def get_nearest_distances(year: int, scores: list[int]) -> list[float]:
        earlier_scores = (
            other for start_year, other in careers.values() if start_year < year
        )
        return sorted(math.dist(scores, other) for other in earlier_scores)[:5]

    expected = [
        (name, distance)
        for name, career in careers.items()
        for distance in get_nearest_distances(*career)
    ]
    assert_same_rows(((row.competitor, row.distance) for row in matches), expected)
    assert len({(row.competitor, row.match_name) for row in matches}) == len(matches)
    assert {row.match_name: row.later_best for row in matches if row.later_best} == {
        "First": 1111
    }


def test_event_conversions_match_hand_computed_values():
    marks = {
        ("A", 2023): {"100": ["10", "12"], "200": ["20"], "400": ["50"]},
        ("A", 2024): {"100": ["10"], "200": ["25"]},
        ("B", 2024): {"100": ["11"]},
    }
    rows = [
        {
            "competitor": name,
            "dob": None,
            "date": f"1 JUN {year}",
            "discipline": slug,
            "mark": mark,
        }
        for (name, year), events in marks.items()
        for slug, event_marks in events.items()
        for mark in event_marks
    ]
    wind_aided_row = rows[-1] | {"discipline": "200", "wind": "+2.5"}
    conversions_df = scouting.compute_event_conversions(
        make_valid_df(*rows, wind_aided_row)
    )
    assert_same_rows(
        conversions_df.drop("sex", "type", "other_type"),
        [
            ("100", "200", 2, 1, 2 / 3, 2.25),
            ("200", "100", 2, 1, 1.0, 0.45),
            ("100", "400", 1, 1, 1 / 3, 5.0),
            ("400", "100", 1, 1, 1.0, 0.2),
            ("200", "400", 1, 1, 0.5, 2.5),
            ("400", "200", 1, 1, 1.0, 0.4),
        ],
    )
