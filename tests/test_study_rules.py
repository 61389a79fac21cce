"""Tests for ranking and analytics rules, using synthetic data and hand-computed expectations."""

from datetime import date

import pytest

from markbook.analytics import careers, conditions, participation, rankings, records
from tests.support import make_raw_df, collect_sorted_rows, make_valid_df

pytestmark = pytest.mark.usefixtures("spark")

JUMP = {"type": "jumps", "discipline": "long-jump"}


def result(
    competitor: str, mark: float = 10, year: int = 2024, day: int = 1, **overrides
) -> dict:
    """Build a raw result row dated in June, converting non-null values to strings."""
    row = {
        "competitor": competitor,
        "mark": mark,
        "date": f"{day} JUN {year}",
    } | overrides
    return {name: None if value is None else str(value) for name, value in row.items()}


def test_country_standings_give_ties_full_points_and_exclude_unknown_countries():
    sprints = [
        ("XXX", 10),
        ("AAA", 11),
        ("BBB", 11),
        ("XXX", 12),
        ("XXX", 13),
        ("XXX", 14),
    ]
    sprints += [("XXX", 15), ("BBB", 16), ("BBB", 16), ("AAA", 17)]
    jumps = [("AAA", 8), ("XXX", 7), ("BBB", 6)]
    valid_df = make_valid_df(
        *(
            result(f"S{i}", mark, nationality=code)
            for i, (code, mark) in enumerate(sprints)
        ),
        *(
            result(f"J{i}", mark, nationality=code, **JUMP)
            for i, (code, mark) in enumerate(jumps)
        ),
        result("A", 11, 2023),
        result("B", 10, 2023, nationality="BBB"),
    )
    assert collect_sorted_rows(rankings.compute_country_standings(valid_df)) == [
        (2023, "Aland", 7, 1, 0, 1, 0, 2),
        (2023, "Beland", 8, 1, 1, 0, 0, 1),
        (2024, "Aland", 7 + 8, 2, 1, 1, 0, 1),
        (2024, "Beland", 7 + 1 + 1 + 6, 4, 0, 1, 1, 1),
    ]


def test_event_depth_deduplicates_athletes_and_compares_only_consecutive_years():
    marks = [9, 9, 8, 7, 6, 5, 4, 3, 2, 2]
    valid_df = make_valid_df(
        *(result(f"A{i}", mark, 2021, **JUMP) for i, mark in enumerate(marks)),
        result("A0", 1, 2021, **JUMP),
        result("Aided", 9.5, 2021, wind="2.1", **JUMP),
        result("A0", 7, 2022, wind="2.0", **JUMP),
        result("A0", 8, 2024, **JUMP),
    )
    assert collect_sorted_rows(
        rankings.compute_event_depth(valid_df).drop(
            "sex", "type", "normalized_discipline"
        )
    ) == [
        (2021, 10, 9, 2, None, 5.5, None),
        (2022, 1, 7, None, None, 7, 5.5),
        (2024, 1, 8, None, None, 8, None),
    ]


def test_national_records_allow_ties_and_multiple_countries_per_athlete():
    valid_df = make_valid_df(
        result("A", 10, 2020),
        result("A", 10, 2022),
        result("B", 10, 2021),
        result("B", 11, 2023, nationality="BBB"),
        result("C", 9, wind="2.1"),
        result("D", 9, nationality="XXX"),
    )
    columns = "nat_full", "competitor", "record_mark", "record_date", "holders"
    assert collect_sorted_rows(records.get_national_records(valid_df), *columns) == [
        ("Aland", "A", 10, date(2020, 6, 1), 2),
        ("Aland", "B", 10, date(2021, 6, 1), 2),
        ("Beland", "B", 11, date(2023, 6, 1), 1),
    ]


def test_participation_cube_athlete_counts_are_non_additive():
    valid_df = make_valid_df(
        result("A", year=2023, result_score=None),
        result("A", result_score=1000),
        result("A", dob=None, result_score=1101),
    )
    cube_rows = collect_sorted_rows(participation.build_participation_cube(valid_df))
    assert len(cube_rows) == 8 * 3
    assert [
        (row[0], *row[4:]) for row in cube_rows if row[1:4] == (None, "sprints", None)
    ] == [
        (2023, 1, 1, None, None),
        (2024, 2, 2, 1050.5, 1101),
        (None, 3, 2, 1050.5, 1101),
    ]


def test_frequent_venues_require_at_least_half_a_percent_of_rows_per_type():
    venue_counts = {"Main": 992, "On the bound": 5, "Rare": 3, None: 400}
    rows = [
        {"venue": venue} for venue, count in venue_counts.items() for _ in range(count)
    ]
    raw_df = make_raw_df(*rows, JUMP | {"venue": "Rare"}, {"type": None})
    assert collect_sorted_rows(participation.find_frequent_venues(raw_df)) == [
        ("jumps", "Rare", 1, 1),
        ("sprints", "Main", 1000, 992),
        ("sprints", "On the bound", 1000, 5),
    ]


def test_home_advantage_weights_home_away_pairs_equally():
    home = {"venue": "Town (AAA)"}
    valid_df = make_valid_df(
        result("A", day=1, result_score=1000, **home),
        result("A", day=2, result_score=1100, **home),
        result("A", day=3, result_score=1000),
        result("A", day=4, result_score=1, venue="Nowhere"),
        result("A", day=5, result_score=None),
        result("B", day=1, result_score=750, **home),
        result("B", day=2, result_score=700),
        result("B", year=2023, result_score=1, **home),
    )
    assert collect_sorted_rows(conditions.compute_home_advantage(valid_df)) == [
        ("Aland", 2, 3, 2, 900, 850)
    ]


def test_wind_effect_slope_is_estimated_within_series():
    valid_df = make_valid_df(
        result("A", 10.2, wind="-1"),
        result("A", 10.0, wind="1"),
        result("A", 1000, wind="0"),
        result("A", 9, wind="10.1"),
        result("B", 12.2, wind="6"),
        result("B", 12.0, wind="10"),
        result("C", 11, wind="1"),
        result("C", 13, wind="1"),
    )
    expected_slope = (-0.2 - 0.4) / (2 + 8)
    actual = collect_sorted_rows(
        conditions.estimate_wind_effect(valid_df),
        "series_count",
        "performances",
        "slope",
    )
    assert actual == [(2, 4, pytest.approx(expected_slope))]


def test_personal_bests_break_ties_by_earliest_date():
    valid_df = make_valid_df(
        result("A", 11, 2019),
        *(result("A", 10, 2021, venue=venue) for venue in ("Z", "Y", "Y", None)),
        result("A", 10, 2022, venue="A"),
        result("A", 9, 2023, wind="2.1"),
        result("A", 12, dob=None, venue=None),
    )
    bests_df = careers.get_personal_bests(valid_df)
    first_date, best_date, last_date, only_date = (
        date(year, 6, 1) for year in (2019, 2021, 2022, 2024)
    )
    assert collect_sorted_rows(bests_df, *bests_df.columns[5:]) == [
        (10, best_date, "Y", 20, 5, 3, first_date, last_date),
        (12, only_date, None, None, 1, 1, only_date, only_date),
    ]


def test_season_bests_do_not_flag_a_tie_as_a_new_personal_best():
    marks = [(2018, 7), (2018, 6), (2021, 6.5), (2022, 7), (2023, 7.5)]
    bests_df = careers.get_season_bests(
        make_valid_df(*(result("A", mark, year, **JUMP) for year, mark in marks))
    )
    assert collect_sorted_rows(bests_df, *bests_df.columns[5:]) == [
        (2018, 7, None, None, 7, True),
        (2021, 6.5, 2018, 7, 7, False),
        (2022, 7, 2021, 6.5, 7, False),
        (2023, 7.5, 2022, 7, 7.5, True),
    ]


def test_age_curves_interpolate_percentiles_of_best_score_per_athlete():
    scores = [("A", 100), ("A", 50), ("B", 200), ("C", 400), ("D", 900), ("E", None)]
    valid_df = make_valid_df(
        *(
            result(name, day=day, result_score=score)
            for day, (name, score) in enumerate(scores, 1)
        ),
        result("A", year=2011, result_score=30),
        result("A", year=2010, result_score=20),
    )
    curves_df = careers.compute_age_curves(valid_df)
    assert collect_sorted_rows(curves_df, *curves_df.columns[3:]) == [
        (10, 1, 30, 30, 30, 30),
        (23, 4, 400, 175, 300, 525),
    ]


def test_nationality_changes_include_reverting_to_a_previous_nationality():
    nationality_history = [
        (1, "AAA"),
        (2, "BBB"),
        (2, "AAA"),
        (3, "XXX"),
        (4, "BBB"),
        (5, "BBB"),
    ]
    valid_df = make_valid_df(
        *(
            result("A", 10 + i, day=day, nationality=code)
            for i, (day, code) in enumerate(nationality_history)
        ),
        result("A", year=2026),
        *(
            result("B", day=day, nationality=code, dob=None)
            for day, code in nationality_history
        ),
    )
    assert collect_sorted_rows(
        careers.find_nationality_changes(valid_df).drop("dob", "sex")
    ) == [
        ("A", date(2024, 6, 4), date(2024, 6, 2), "Aland", "Beland"),
        ("A", date(2026, 6, 1), date(2024, 6, 5), "Beland", "Aland"),
    ]


def test_junior_retention_counts_athletes_returning_after_a_gap():
    # The athletes were born in August 2000: age 9 in June 2010, 19 in June 2020, 20 in June 2021.
    seasons = {
        "A": (2020, 2021, 2023),
        "B": (2020, 2023),
        "Adult": (2021,),
        "Child": (2010, 2020),
    }
    rows = (
        result(name, year=year) for name, years in seasons.items() for year in years
    )
    assert collect_sorted_rows(
        careers.compute_junior_retention(make_valid_df(*rows, result("A", 11, 2021)))
    ) == [
        (2020, "male", 0, 2, 2, 1),
        (2020, "male", 1, 2, 1, 0.5),
        (2020, "male", 3, 2, 2, 1),
    ]
