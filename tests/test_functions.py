"""Example-based tests for column expressions. The malformed values are synthetic."""

from datetime import date, datetime
from math import inf

import pytest
from pyspark.sql import functions as F

from markbook.functions import dates, disciplines, labels, numbers, spelling, venues
from markbook.schema import BIGINT, DATE, INT, TEXT, TIMESTAMP, build_schema
from markbook.session import temporary_setting
from tests.support import ALL_TIME_LIST, make_attempt, make_pages_df, make_raw_df, table

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps(function, cases: dict, input_type=TEXT) -> None:
    # Repartition so the optimizer cannot pre-evaluate the rows and the generated code is exercised.
    input_df = table(
        build_schema(["x"], x=input_type), ({"x": x} for x in cases)
    ).repartition(1)
    assert dict(input_df.select("x", function(F.col("x"))).collect()) == cases


def test_missing_tokens_match_exactly():
    unchanged = {text: text for text in (" NA", "na", "NONE", " ", "0", "Nandi")}
    assert_maps(
        numbers.null_if_missing,
        dict.fromkeys([*numbers.MISSING_TOKENS, None]) | unchanged,
    )


def test_parse_mark():
    valid = {
        "9.58": 9.58,
        "8952": 8952.0,
        "1:45.30": 105.3,
        "1:08.04": 68.03999999999999,
        "2:01:39": 7299.0,
        "10.2h": 10.2,
        "10.2H": 10.2,
        "2h01:39": 12099.0,
        "1:75": 135.0,
        " 1 :\u00a02\n": 62.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1E2": 100.0,
    }
    invalid = [
        "DNF",
        "NM",
        "9.95A",
        "7.5d",
        "1_0",
        "10,84",
        "1:",
        ":1",
        "1:2:3:4",
        "h",
        ".",
    ]
    invalid += [
        "1e999",
        "-1e999",
        "1e308:0:0",
        "1e999:-1e999",
        "inf",
        "NAN",
        "0x1p3",
        "٣",
    ]
    assert_maps(numbers.parse_mark, valid | dict.fromkeys(invalid, inf) | {None: None})


def test_wind_must_be_a_finite_number():
    invalid = dict.fromkeys(["NWI", "1,2", "−1.2", "1e999", "Infinity", "1f", None])
    assert_maps(numbers.to_finite, {"+1.3": 1.3, " -0.4 ": -0.4} | invalid)


def test_score_must_be_a_32_bit_integer():
    valid = {"950": 950, "950.0": 950, "1e3": 1000, "-2147483648": -(2**31)}
    assert_maps(
        numbers.to_whole, valid | dict.fromkeys(["950.5", "-", "2147483648", "1e999"])
    )


def test_printed_ranks():
    invalid = dict.fromkeys(["==2", "2.", "1234567890", "7\n", None])
    assert_maps(numbers.printed_rank, {"7": 7, "=2": 2} | invalid)


def test_parse_date():
    valid = {
        "21 AUG 1986": date(1986, 8, 21),
        "1 Aug 1986": date(1986, 8, 1),
        "31  dec   1999": date(1999, 12, 31),
        "29 FEB 2020": date(2020, 2, 29),
        "10 OCT 1582": date(1582, 10, 10),
        "01 JAN 0001": date(1, 1, 1),
    }
    invalid = [
        "1986",
        "AUG 1986",
        "31 FEB 2020",
        "29 FEB 1900",
        "00 MAY 1990",
        "1986-08-21",
    ]
    invalid += [
        "04 MAY 90",
        "04 JUNE 1990",
        "04 XXX 1990",
        " 04 MAY 1990",
        "04 MAY 1990\n",
    ]
    assert_maps(
        dates.parse_date, valid | dict.fromkeys([*invalid, "01 JAN 0000", None])
    )


def test_age_uses_365_day_years_and_rounds_down():
    ages = {
        date(2020, 6, 10): 20,
        date(2020, 6, 9): 19,
        date(2000, 6, 14): -1,
        None: None,
    }
    assert_maps(
        lambda day: dates.compute_age(day, F.lit(date(2000, 6, 15))), ages, DATE
    )


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(spark):
    with temporary_setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        cases = {datetime(2026, 3, 29, 2, 59, 59): datetime(2026, 3, 29, 2)}
        assert_maps(dates.hour_start, cases, TIMESTAMP)


def test_normalize_discipline():
    cases = {
        "shot-put-6kg": "shot-put",
        "javelin-throw-700g": "javelin-throw",
        "high-jump-boys": "high-jump",
        "hammer-throw_u20": "hammer-throw",
        "100m-hurdles": "100-metres-hurdles",
        "110m-hurdles-99cm": "110-metres-hurdles",
        "heptathlon-girls": "heptathlon",
        "shot-put-5kg-u18": "shot-put-5kg",
        "discus-throw-1.5kg": "discus-throw-1.5kg",
        "triple-jump-U18": "triple-jump-U18",
        None: None,
    }
    assert_maps(disciplines.normalize_discipline, cases)


def test_exact_alias_match_preserves_target_suffix():
    aliases = {"mile": "mile-u20"}
    cases = {"mile": "mile-u20", "road-mile": "road-mile"}
    assert_maps(lambda slug: disciplines.normalize_discipline(slug, aliases), cases)
    assert_maps(
        lambda slug: disciplines.normalize_discipline(slug, {}), {"mile-u20": "mile"}
    )


def test_classify_event():
    cases = {"relays": "track", "jumps": "field", "combined-events": "mixed"}
    assert_maps(
        disciplines.classify_event, cases | {"Jumps": "unknown", None: "unknown"}
    )


def test_venue_code_returns_first_match():
    cases = {
        "Arena (i), Town, MA (AAA)": "AAA",
        "Park (Old), Town (AAA)": "Old",
        "Field (East), Town (aaa)": "aaa",
        "Hall (ÅLÖ)": "ÅLÖ",
        "Town": None,
        None: None,
    }
    assert_maps(venues.venue_code, cases)


def test_size_labels():
    cases = {
        0: "0.00 MB",
        131072: "0.12 MB",
        393216: "0.38 MB",
        2**30: "1024.00 MB",
        2**30 + 1: "1.00 GB",
        2**63 - 1: "8589934592.00 GB",
        -1: None,
        None: None,
    }
    assert_maps(labels.size_label, cases, BIGINT)


def test_year_range_labels():
    cases = {2025: "_2025", 2022: "_2022-2025", None: ""}
    assert_maps(
        lambda first_year: labels.year_range_label(first_year, F.lit(2025)), cases, INT
    )


def test_list_names_replace_spaces_and_slashes():
    lists_df = make_raw_df({"discipline": "trail/mountain run"}, ALL_TIME_LIST)
    assert lists_df.select(labels.list_folder(), labels.list_file_name()).collect() == [
        ("seasons/2024/male", "2024_sprints_trail-mountain_run_senior.csv"),
        ("all-time/male", "sprints_100-metres_senior.csv"),
    ]


def test_page_urls():
    pages_df = make_pages_df(
        make_attempt("2025-03-04", "", list_year=None),
        make_attempt("2025-03-04T23:30", "", **ALL_TIME_LIST),
    )
    missing_year_url, all_time_url = (
        url for (url,) in pages_df.select(labels.page_url()).collect()
    )
    assert missing_year_url is None
    assert all_time_url.startswith(
        "https://s1.example/records/all-time-toplists/sprints/100-metres/"
    )
    assert "&lastDay=2025-03-04&" in all_time_url


def test_name_normalization_and_trigrams():
    cases = {"Éva O'NÉILL-2": "evaoneill", "Łukasz\u00a0Ñ": "łukaszn", "123": ""}
    assert_maps(
        lambda name: spelling.strip_non_letters(spelling.fold_case_and_accents(name)),
        cases,
    )
    assert_maps(
        spelling.trigrams, {"anana": ["ana", "nan"], "ab": [], "𐐨abc": ["𐐨ab", "abc"]}
    )
