"""Tests for audit and report rules, using synthetic data with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from markbook.analytics import conditions
from markbook.operators import audits, datasets, extraction, releases, uploads
from markbook.plans import fetching
from markbook.schema import CATALOG_KEY, DATASET_LISTING, RUN_REQUESTS, build_schema
from tests.support import (
    ALL_TIME_LIST,
    make_attempt,
    make_cleaned_df,
    countries,
    make_complete_attempt,
    list_page,
    make_pages_df,
    format_list_date,
    make_raw_df,
    collect_sorted_rows,
    table,
    make_raw_files_df,
    make_valid_df,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")

JUMP = {"type": "jumps", "discipline": "long-jump"}


def test_quality_report_distinguishes_missing_from_invalid_values():
    raw_df = make_raw_df(
        {},
        {"date": "16 aug 2024"},
        {"mark": "NA"},
        {"mark": ""},
        {"mark": "DNF"},
        {"date": "None"},
        {"date": "31 FEB 2024"},
        {"date": "2024", "dob": None},
        {"dob": "2000"},
        {"nationality": "XXX", "venue": "Town"},
        {"nationality": None, "date": "31 DEC 2023"},
        ALL_TIME_LIST,
    )
    # Cleaning produces three duplicate pairs: from date casing, null marks and null dates.
    # Counts: rows, duplicates; missing/invalid marks, dates, DOBs; unknown countries; off-season.
    assert collect_sorted_rows(audits.quality_report(raw_df, countries())) == [
        (1, "all-time", None, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, "seasons", 2024, 11, 3, 2, 1, 1, 2, 1, 1, 2, 1, 1),
    ]


def test_unknown_country_codes_are_counted_by_source_column():
    entries = ({"code": code, "label": code} for code in ("aaa", "bbb", "CCC"))
    raw_df = make_raw_df(
        {"nationality": "XXX", "competitor": "A"},
        {"nationality": "xxx", "competitor": "A", "venue": "Town (XXX)"},
        {"nationality": "XXX", "competitor": None},
        {"nationality": "AAA ", "competitor": "B"},
        {"nationality": "NA", "competitor": "C", "venue": "Town (CCC) (BBB)"},
    )
    registry_df = table(build_schema(["code", "label"]), entries)
    assert collect_sorted_rows(audits.unknown_country_codes(raw_df, registry_df)) == [
        ("aaa ", 1, 0, 1, False),
        ("ccc", 0, 1, 0, True),
        ("xxx", 3, 1, 1, False),
    ]


def test_ranks_are_recomputed_with_ties_after_deduplication():
    sprints = [
        ("1", "9"),
        ("1", "9"),
        ("=2", "10.0"),
        ("2", "10.00"),
        ("3", "11"),
        ("9", "12"),
    ]
    ignored = [("", "9.5"), ("1.", "9.6"), ("99", "DNF"), ("1234567890", "9.7")]
    rows = [{"rank": rank, "mark": mark} for rank, mark in sprints + ignored]
    rows += [JUMP | {"rank": "1", "mark": "8.1"}, JUMP | {"rank": "2", "mark": "8.0"}]
    columns = "discipline", "ranked_rows", "last_rank", "mismatches", "first_mismatch"
    assert collect_sorted_rows(
        audits.rank_mismatches(make_cleaned_df(*rows)), *columns
    ) == [
        ("100-metres", 5, 9, 2, 3),
        ("long-jump", 2, 2, 0, None),
    ]


def test_age_audit_boundary_values():
    def date_at_age(age: int) -> date:
        return date(1900, 1, 1) + timedelta(365 * age)

    ages_by_category = {
        "senior": [9, 10, 100, 101],
        "u18": [17, 18, 18, 19],
        "u20": [19, 20, 101],
        "U20": [30],
    }
    rows = (
        {
            "age_cat": category,
            "dob": "01 JAN 1900",
            "date": format_list_date(date_at_age(age)),
        }
        for category, ages in ages_by_category.items()
        for age in ages
    )
    problems_df = audits.age_problems(
        make_cleaned_df(*rows, {"age_cat": "u18", "dob": None})
    )
    assert collect_sorted_rows(problems_df.drop("competitor", "dob", "sex")) == [
        ("senior", "implausible", 2, 9, 101, date_at_age(9), date_at_age(101)),
        ("u18", "over_age", 3, 18, 19, date_at_age(18), date_at_age(19)),
        ("u20", "implausible", 1, 101, 101, date_at_age(101), date_at_age(101)),
        ("u20", "over_age", 1, 20, 20, date_at_age(20), date_at_age(20)),
    ]


def test_all_time_reconciliation_assigns_each_status():
    all_time = [{"competitor": name} for name in "AABC"]
    all_time += [
        {"competitor": "D", "date": "01 JUN 2023"},
        {"competitor": "E", "mark": "DNF"},
    ]
    all_time.append({"competitor": "F", "source_id": 3})
    seasons = [{}, {"competitor": "A", "list_year": 2025, "mark": "10.0"}]
    seasons += [{"competitor": name, "source_id": 2} for name in "AB"]
    cleaned_df = make_cleaned_df(*(ALL_TIME_LIST | row for row in all_time), *seasons)
    assert collect_sorted_rows(
        audits.reconcile_all_time(cleaned_df), "competitor", "status"
    ) == [
        ("A", "found"),
        ("B", "other_source"),
        ("C", "missing"),
        ("D", "not_covered"),
        ("F", "not_covered"),
    ]


def test_outliers_are_strictly_below_half_or_above_twice_lower_median():
    marks = ["4", "5", "9", "10", "12", "13", "20", "21", "21", "21"]
    outliers_df = conditions.find_mark_outliers(
        make_valid_df(*({"mark": mark} for mark in marks))
    )
    assert collect_sorted_rows(
        outliers_df, "mark_numeric", "median_mark", "ratio", "side"
    ) == [
        (4, 10, 0.4, "low"),
        (21, 10, 2.1, "high"),
    ]


def test_catalog_impact_reports_each_change_type():
    reclassified = {"discipline": "mile", "type": "road-running"}
    old_df = make_raw_df({}, {"discipline": "mile"}).select(*CATALOG_KEY)
    new_df = make_raw_df({}, reclassified).select(*CATALOG_KEY)
    raw_df = make_raw_df(
        {}, {}, ALL_TIME_LIST, {"discipline": "mile"}, {"discipline": None}
    )
    assert collect_sorted_rows(
        audits.catalog_impact(raw_df, old_df, new_df).drop("sex", "age_cat")
    ) == [
        ("100-metres", "sprints", "kept", 2, 3),
        ("mile", "road-running", "added", 0, 0),
        ("mile", "sprints", "removed", 1, 1),
        (None, "sprints", "unlisted", 1, 1),
    ]


def listing(*files: tuple):
    """Build a storage listing from (release ID, year or path, day in January, size) tuples."""

    def resolve_path(name: int | str) -> str:
        return (
            name
            if isinstance(name, str)
            else f"seasons/{name}_track_field_performances.csv"
        )

    rows = (
        {"release_id": release_id, "path": resolve_path(name), "size_bytes": size}
        | {"modified_at": datetime(2026, 1, day)}
        for release_id, name, day, size in files
    )
    return table(DATASET_LISTING, rows)


def test_combined_dataset_is_reported_as_current_stale_or_missing():
    combined_name = "combined_track_field_performances_{}_{}.csv".format
    listing_df = listing(
        (1, 999, 1, 0),
        (1, 2020, 2, 9),
        (1, f"seasons/{combined_name(999, 2020)}", 2, 9),
        (2, 2020, 3, 9),
        (2, f"seasons/{combined_name(2020, 2020)}", 2, 9),
        (3, 2021, 1, 9),
        (3, "seasons/old/2001_track_field_performances.csv", 1, 9),
        (3, f"seasons/{combined_name(2020, 2021)}", 2, 9),
        (4, "seasons/2020_track_field_performances.CSV", 1, 9),
    )
    assert collect_sorted_rows(releases.combined_dataset_state(listing_df)) == [
        (1, 2, 999, 2020, combined_name(999, 2020), "current"),
        (2, 1, 2020, 2020, combined_name(2020, 2020), "stale"),
        (3, 1, 2021, 2021, combined_name(2021, 2021), "missing"),
    ]


def test_releases_are_compared_in_completion_order():
    old_sizes = {2019: 10, 2020: 10, 2021: 10, 2022: 10, 2023: 10}
    new_sizes = {2020: 10, 2021: 11, 2022: 9, 2023: None, 2024: 5}
    listing_df = listing(
        *((8, year, 1, size) for year, size in old_sizes.items()),
        *((3, year, 2, size) for year, size in new_sizes.items()),
    )
    assert collect_sorted_rows(releases.yearly_dataset_changes(listing_df)) == [
        (3, 2019, "removed", 10, None),
        (3, 2021, "grown", 10, 11),
        (3, 2022, "shrunk", 10, 9),
        (3, 2024, "added", None, 5),
        *((8, year, "added", None, 10) for year in old_sizes),
    ]


def test_path_mismatches_use_exact_string_comparison():
    header = "sex,type,discipline\n"
    matching_row = "male,throws,shot-put\n"
    mismatched_rows = "Male,throws,shot-put-6kg\n,throws,shot-put\n"
    files_df = make_raw_files_df(
        (
            "all-time/male/throws_shot-put_senior.csv",
            header + 2 * matching_row + mismatched_rows,
        ),
        ("seasons/2024/male/2024_throws_shot-put_u20.csv", header + matching_row),
        ("notes/throws.csv", header + mismatched_rows),
    )
    mismatches_df = uploads.path_mismatches(uploads.parse_lists(files_df))
    assert collect_sorted_rows(mismatches_df.drop("path")) == [(0, 4, 2, 0, 1)]


def test_variants_and_sources_merge_into_one_group():
    variants = [
        {},
        {},
        {"source_id": 2},
        {"age_cat": None},
        {"discipline": "100-metres-u18"},
    ]
    groups_df = datasets.merged_groups(
        make_cleaned_df(*variants, ALL_TIME_LIST, {"discipline": None})
    )
    assert collect_sorted_rows(
        groups_df, "file_name", "slugs", "list_count", "row_count"
    ) == [
        ("2024_male_sprints_100-metres.csv", "100-metres,100-metres-u18", 4, 5),
        ("male_sprints_100-metres.csv", "100-metres", 1, 1),
        (None, "", 1, 1),
    ]


def test_failed_and_empty_fetches_do_not_replace_current_snapshot():
    pages_df = make_pages_df(
        make_complete_attempt("2025-01-01", "A"),
        make_complete_attempt("2025-01-02", "A", "B"),
        make_attempt("2025-01-03", list_page("A"), None),
        make_complete_attempt("2025-01-04"),
        make_complete_attempt("2025-01-01", sex="female"),
    )
    overview_df = extraction.snapshot_overview(
        extraction.read_fetches(pages_df).attempts
    )
    columns = "sex", "fetched_at", "usable_rows", "attempts", "newer_attempts"
    assert collect_sorted_rows(overview_df, *columns) == [
        ("male", datetime(2025, 1, 2), 2, 4, 2)
    ]


def test_fetch_resumes_at_first_failed_or_missing_page():
    page = list_page("A")
    pages_df = make_pages_df(
        make_attempt("2025-01-01", page, None, page, None, discipline="failed"),
        make_complete_attempt("2025-01-01", "A", "B", discipline="no start")[1:],
        make_complete_attempt("2025-01-01", "A", discipline="no end"),
        make_attempt("2025-01-02", page, page, discipline="no end"),
        make_attempt("2025-01-01", None, discipline="mended"),
        make_complete_attempt("2025-01-02", "A", discipline="mended"),
    )
    missing_pages_df = extraction.first_missing_pages(extraction.read_fetches(pages_df))
    assert collect_sorted_rows(missing_pages_df, "discipline", "page", "failed") == [
        ("failed", 2, True),
        ("no end", 3, False),
        ("no start", 1, False),
    ]


def test_requests_with_unknown_mode_are_quarantined(spark, warehouse):
    base_row = {"source_id": 1, "requested_at": datetime(2026, 5, 1)}
    request_modes = [(1, None), (1, None), (2, "seasons"), (3, "Seasons"), (4, "")]
    requests_df = table(
        RUN_REQUESTS,
        (base_row | {"request_id": n, "mode": mode} for n, mode in request_modes),
    )
    lists_df = fetching.expand_requests(
        warehouse, requests_df, make_raw_df({}).select(*CATALOG_KEY)
    )
    assert collect_sorted_rows(lists_df, "folder", "requests") == [
        ("all-time/male", 1),
        ("seasons/2026/male", 2),
    ]
    quarantined_df = spark.read.parquet((warehouse.reports / "bad_requests").path)
    assert collect_sorted_values(quarantined_df, "request_id") == [3, 4]
