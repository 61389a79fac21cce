"""Tests for the analytics business rules, using small synthetic datasets."""

import random
from datetime import date, timedelta

import pytest

from markbook.analytics import (
    careers,
    identity,
    participation,
    rankings,
    records,
    rivalry,
    strength,
    venues,
)
from markbook.operators.datasets import with_sort_position
from tests import brute_force
from tests.support import (
    ALL_TIME_LIST,
    assert_same_rows,
    make_cleaned_df,
    countries,
    format_list_date,
    make_raw_df,
    collect_sorted_rows,
    make_valid_df,
)

pytestmark = pytest.mark.usefixtures("spark")

JUMP = {"type": "jumps", "discipline": "long-jump"}


def test_invalid_marks_sort_first_in_field_events_and_nulls_sort_last():
    marks = ["8.2", "7.9", "7.90", "NM", None]
    ranked_df = with_sort_position(
        make_cleaned_df(
            *(event | {"mark": mark} for event in ({}, JUMP) for mark in marks)
        )
    )
    positions = {(row.type, row.mark): row.sort_pos for row in ranked_df.collect()}
    assert [positions["sprints", mark] for mark in marks] == [3, 1, 1, 4, 5]
    assert [positions["jumps", mark] for mark in marks] == [2, 3, 3, 1, 5]


def test_merges_duplicate_listings_of_same_result():
    listings = [
        {"nationality": "XXX"},
        ALL_TIME_LIST | {"wind": "2.1"},
        {"nationality": "BBB"},
    ]
    invalid_rows = [{"mark": "DNF"}, {"mark": "0"}, {"type": "relays"}, {"type": None}]
    invalid_rows.append({"date": "2024"})
    valid_df = make_valid_df(*listings, *invalid_rows)
    assert collect_sorted_rows(valid_df, "listings", "nat_full", "wind_legal") == [
        (3, "Aland", False)
    ]


def test_top_list_keeps_ties_at_cutoff():
    marks = {"A": "8.1", "B": "8.0", "C": "8.0", "D": "7.9"}
    valid_df = make_valid_df(
        *(JUMP | {"competitor": name, "mark": mark} for name, mark in marks.items())
    )
    top_df = rankings.season_top_lists(valid_df, places=2)
    assert collect_sorted_rows(top_df, "competitor", "place") == [
        ("A", 1),
        ("B", 2),
        ("C", 2),
    ]


def test_new_record_requires_better_wind_legal_mark_on_later_date():
    valid_df = make_valid_df(
        {"date": "01 JAN 2024", "mark": "10.0"},
        {"date": "02 JAN 2024", "mark": "10.0"},
        {"date": "03 JAN 2024", "mark": "9.0", "wind": "+2.1"},
        {"date": "04 JAN 2024", "mark": "9.9"},
        {"date": "04 JAN 2024", "mark": "9.8"},
    )
    progression_df = records.compute_record_progression(valid_df)
    assert collect_sorted_rows(
        progression_df, "record_mark", "previous_mark", "days_stood"
    ) == [
        (9.8, 10.0, None),
        (10.0, None, 3),
    ]
    assert collect_sorted_rows(
        records.compute_record_gaps(valid_df), "standing_record"
    ) == [(10.0,)] * 4 + [(None,)]


def test_rolling_form_uses_364_day_lookback():
    start = date(2020, 1, 1)
    scores = {0: 1000, 364: 800, 365: 600}
    rows = [
        {
            "date": format_list_date(start + timedelta(day_offset)),
            "result_score": str(score),
        }
        for day_offset, score in scores.items()
    ]
    form_df = careers.compute_rolling_form(make_valid_df(*rows)).orderBy("date")
    assert [row.form_score for row in form_df.collect()] == [1000, 900, 700]


def test_meeting_spans_year_boundary_but_splits_on_date_gap():
    days = ["31 DEC 2023", "01 JAN 2024", "03 JAN 2024"]
    valid_df = make_valid_df(
        *({"date": day, "dob": None, "result_score": None} for day in days)
    )
    assert collect_sorted_rows(
        participation.reconstruct_meetings(valid_df),
        "performances",
        "athletes",
        "strength",
    ) == [
        (1, 1, None),
        (2, 1, None),
    ]


@pytest.mark.usefixtures("either_scale")
def test_head_to_head_only_pairs_athletes_in_same_heat():
    results = [("A", "1"), ("A", "9"), ("B", "2"), ("C", "2"), ("D", "3.")]
    results += [("B", "1h1"), ("A", "2h1")]
    valid_df = make_valid_df(
        *(
            {"competitor": name, "position": position, "dob": None}
            for name, position in results
        )
    )
    assert collect_sorted_rows(
        rivalry.head_to_head(valid_df), "competitor", "rival", "wins", "losses"
    ) == [
        ("A", "B", 1, 1),
        ("A", "C", 1, 0),
        ("B", "A", 1, 1),
    ]


@pytest.mark.usefixtures("either_scale")
def test_strength_matches_pagerank_over_head_to_head_results():
    rng = random.Random(5)
    sprints = [
        {"competitor": name, "dob": None, "position": f"{rng.randint(1, 4)}h{heat}"}
        for heat in range(6)
        for name in rng.sample("ABCDEFG", 4)
    ]
    unbeaten = {"competitor": "Z", "position": "0h1"}
    jumps = [
        JUMP | {"competitor": name, "position": position}
        for name, position in (("A", "1"), ("B", "2"))
    ]
    without_rival = [{"position": "1h9"}, {"sex": "female"}]
    valid_df = make_valid_df(*sprints, unbeaten, *jumps, *without_rival)
    expected = brute_force.pagerank_strengths(
        collect_sorted_rows(rivalry.head_to_head(valid_df)), iterations=3
    )
    assert_same_rows(
        strength.compute_athlete_strength(valid_df, iterations=3), expected
    )


@pytest.mark.usefixtures("either_scale")
def test_identity_resolution_merges_transitive_matches():
    chained_names = ["Abcdefghijkl" + "x" * suffix_length for suffix_length in range(6)]
    other_names = [
        "ÁBC-defghijkl",
        "Zbcdefghijkl",
        "Bacdefghijkl",
        "a",
        "b",
        "ab",
        "abcd",
        "1",
        "2",
    ]
    valid_df = make_valid_df(
        *({"competitor": name} for name in chained_names + other_names),
        {"competitor": chained_names[0], "sex": "female"},
        {"competitor": chained_names[-1], "dob": None},
        {"competitor": chained_names[-1], "dob": "01 JAN 1990"},
        {"competitor": "abcd", "dob": "01 JAN 1990"},
        {"competitor": "abcd", "dob": None, "nationality": "XXX"},
    )
    expected = brute_force.resolve_persons(
        collect_sorted_rows(valid_df, *identity.PROFILE_KEY)
    )
    assert max(row[-1] for row in expected) == 10
    assert_same_rows(identity.resolve_athlete_identities(valid_df), expected)


def test_similar_names_match_only_within_sex_and_country():
    similar_names = ["Marianne Example", "MARIANNE-EXAMPLE", "Marianne Examples"]
    rows = (
        {"competitor": name} for name in [*similar_names, "Someone Else", "Al", "AL"]
    )
    valid_df = make_valid_df(*rows, {"competitor": "marianne example", "sex": "female"})
    expected = brute_force.similar_pairs(
        collect_sorted_rows(valid_df, "sex", "nat_full", "competitor")
    )
    assert len(expected) == 3
    assert {
        row[:4]: row[4] for row in identity.find_similar_names(valid_df).collect()
    } == expected


def test_spelling_variants_resolve_to_one_canonical_venue():
    spelling_variants = [
        "Élan Stadium, Town, ST (AAA)",
        "Élan Stadium,\n  Town, ST (AAA) (i)",
        "ELAN STADIUM, TOWN, ST (AAA) (I)",
        "Élan Stad., Town, ST (aaa)",
        *["Élan Stadium Town ST"] * 3,
    ]
    other_venues = [
        "Park (Old), Town (AAA)",
        "Park, Town (AAA)",
        "Town (AAA)",
        "Town (BBB)",
        "Town",
    ]
    raw_df = make_raw_df(
        *({"venue": text} for text in [*spelling_variants, *other_venues, None])
    )
    spellings = venues.match_spellings(raw_df)
    canonical_df = venues.build_canonical_venues(spellings, countries())
    assert collect_sorted_rows(canonical_df.drop("venue_id", "country_code")) == [
        ("Park", "Town", "Aland", 1, 1, 0, "Park, Town (AAA)"),
        ("Park (Old)", "Town", "Aland", 1, 1, 0, "Park (Old), Town (AAA)"),
        ("Town", "Town", "Aland", 1, 1, 0, "Town (AAA)"),
        ("Town", "Town", "Beland", 1, 1, 0, "Town (BBB)"),
        ("Town", "Town", "Unknown", 1, 1, 0, "Town"),
        ("Élan Stadium", "Town", "Aland", 5, 7, 2, "Élan Stadium, Town, ST (AAA)"),
    ]
