"""Test queries end to end on the dirty sample tables against reference SQL or brute force."""

import inspect
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from markbook.queries import (
    athletes,
    audits,
    cleaning,
    coverage,
    extraction,
    maintenance,
    publishing,
    results,
    streaming,
    uploads,
)
from markbook.queries.sql import has_statement, build_statement
from markbook.schema import CLEANED_COLUMNS, LIST_KEY
from tests import brute_force
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows

MODULES = (
    athletes,
    audits,
    cleaning,
    coverage,
    extraction,
    maintenance,
    publishing,
    results,
    uploads,
)

STATEMENTS = {
    query: build_statement(name)
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_statement(name)
} | {
    publishing.end_to_end: build_statement(
        "published_rows", raw_rows="extract_performances"
    ),
    publishing.refresh_season: build_statement(
        "build_season_datasets", raw_rows="refreshed_rows"
    ),
    streaming.incremental_ingest: build_statement("extract_performances"),
    streaming.stream_attempt_status: build_statement("attempt_status"),
    streaming.stream_fetch_health: build_statement("fetch_health"),
    streaming.stream_clean_publish: build_statement("season_rows"),
    streaming.stream_all_time_dedup: build_statement("all_time_rows"),
    streaming.stream_season_leaders: build_statement("season_leaders"),
    streaming.stream_csv_ingest: build_statement("uploads_in_force"),
}


@pytest.fixture(scope="module")
def ask(rough_db):
    """Return a function that runs SQL in DuckDB, with the ``valid`` table available."""
    rough_db.execute(
        f"CREATE OR REPLACE TABLE valid AS {build_statement('valid_performances')}"
    )
    return lambda sql: rough_db.sql(sql).fetchall()


@pytest.fixture(scope="module")
def outcomes(request, spark, rough_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, rough_dir)
        return result_df.columns, result_df.collect()

    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    selected_queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, rough_db, query):
    columns, rows = outcomes[query].result()
    expected = rough_db.sql(STATEMENTS[query])
    assert rows and columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


def test_dataset_inventory(spark, rough_dir, ask):
    inventory = publishing.dataset_inventory(spark, rough_dir).collect()
    assert_same_rows(
        (row[:4] for row in inventory), ask(build_statement("dataset_row_counts"))
    )
    assert all(row.file_size == f"{row.size_bytes / 2**20:.2f} MB" for row in inventory)


def test_clean_csv_tree(spark, rough_dir, ask):
    cleaned_df = uploads.clean_csv_tree(spark, rough_dir).fillna(
        {"venue_country": "Unknown"}
    )
    compared_cols = [
        name for name in CLEANED_COLUMNS if name not in ("discipline", "type")
    ]
    cleaned_sql = build_statement(
        "clean_performances", raw_rows="uploaded_rows_by_path"
    )
    expected = ask(
        f"SELECT source_id, mode, list_year, {', '.join(compared_cols)} FROM ({cleaned_sql})"
    )
    assert_same_rows(
        cleaned_df.select("file_id", "mode", "list_year", *compared_cols), expected
    )


def test_athlete_strength(spark, rough_dir, ask):
    expected = brute_force.pagerank_strengths(ask(build_statement("head_to_head")))
    assert_same_rows(athletes.athlete_strength(spark, rough_dir), expected)


def test_venue_effects(spark, rough_dir, ask):
    scores = ask(
        """SELECT to_json((competitor, dob, sex, type, normalized_discipline, season)),
                  venue, result_score
           FROM valid WHERE venue IS NOT NULL AND result_score IS NOT NULL"""
    )
    assert_same_rows(
        results.venue_effects(spark, rough_dir), brute_force.venue_pars(scores)
    )


def test_athlete_identities(spark, rough_dir, ask):
    expected = brute_force.resolve_persons(
        ask("SELECT DISTINCT competitor, dob, sex, nat_full FROM valid")
    )
    assert_same_rows(athletes.athlete_identities(spark, rough_dir), expected)


def test_merged_personal_bests(spark, rough_dir, ask):
    persons = brute_force.resolve_persons(
        ask("SELECT DISTINCT competitor, dob, sex, nat_full FROM valid")
    )
    person_lookup = {row[:4]: row[4:6] for row in persons}
    wind_legal_rows = ask(
        """SELECT competitor, dob, sex, nat_full, type, normalized_discipline,
                  if(track_field = 'track', 1, -1) * mark_numeric
           FROM valid WHERE wind_legal"""
    )
    careers = brute_force.group_by(
        wind_legal_rows, lambda row: (*person_lookup[row[:4]], row[2], *row[4:6])
    )
    expected = [
        (*key, abs(min(row[6] for row in rows)), len(rows))
        for key, rows in careers.items()
    ]
    bests_df = athletes.merged_personal_bests(spark, rough_dir)
    assert_same_rows(bests_df.select(*bests_df.columns[:6], "performances"), expected)


def test_similar_athlete_names(spark, rough_dir, ask):
    names = ask("SELECT DISTINCT sex, nat_full, competitor FROM valid")
    expected_pairs = brute_force.similar_pairs(names)
    rows = athletes.similar_athlete_names(spark, rough_dir).collect()
    actual_pairs = {row[:4]: row.similarity for row in rows}
    assert len(actual_pairs) == len(rows) >= 0.97 * len(expected_pairs) > 0
    assert actual_pairs.items() <= expected_pairs.items()
    assert all(
        pair in actual_pairs
        for pair, similarity in expected_pairs.items()
        if similarity == 1
    )


def test_approx_distinct_athletes(spark, rough_dir, ask):
    exact = ask(
        """SELECT nat_full, season, count(*), count(DISTINCT (competitor, dob, sex))
           FROM valid GROUP BY CUBE (nat_full, season)"""
    )
    estimates = collect_sorted_rows(results.approx_distinct_athletes(spark, rough_dir))
    for estimate, expected in zip(estimates, collect_sorted_rows(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.03)


def test_approx_mark_percentiles(spark, rough_dir, ask):
    exact = ask(
        """SELECT sex, type, normalized_discipline, season, list(mark_numeric ORDER BY mark_numeric)
           FROM valid GROUP BY ALL"""
    )
    estimates = collect_sorted_rows(results.approx_mark_percentiles(spark, rough_dir))
    for estimate, (*key, marks) in zip(
        estimates, collect_sorted_rows(exact), strict=True
    ):
        assert estimate[:5] == (*key, len(marks))
        tolerance = 0.005 * len(marks) + 1
        for quantile, mark in zip(
            (0.01, 0.1, 0.5, 0.9, 0.99), estimate[5:], strict=True
        ):
            min_rank = bisect_left(marks, mark) + 1
            max_rank = bisect_right(marks, mark)
            assert (
                mark in marks
                and min_rank - tolerance
                <= quantile * len(marks)
                <= max_rank + tolerance
            )


def test_each_venue_spelling_maps_to_one_canonical_venue(spark, rough_dir, ask):
    lookup_sql = build_statement("venue_country_lookup")
    spelling_counts = ask(
        f"SELECT venue, row_count FROM ({lookup_sql}) WHERE venue IS NOT NULL"
    )
    spellings_df = results.venue_spellings(spark, rough_dir)
    venues_df = results.canonical_venues(spark, rough_dir)
    assert_same_rows(spellings_df.select("venue", "listings"), spelling_counts)
    venue_totals_df = spellings_df.groupBy("venue_id").sum("listings")
    assert_same_rows(venues_df.select("venue_id", "listings"), venue_totals_df)
    assert venues_df.count() < len(spelling_counts) / 2


@pytest.mark.parametrize("query", [uploads.clean_raw_export])
def test_cleaned_export_matches_cleaned_source_rows(outcomes, ask, query):
    # The year is parsed from the file path, and all-time list paths do not contain one.
    source_sql = """(SELECT * REPLACE (if(mode = 'seasons', list_year, NULL) AS list_year)
        FROM raw_performances
        WHERE sex || age_cat || type || discipline IS NOT NULL
          AND (mode = 'all-time' AND regexp_full_match(sex, '[^/]+')
               OR mode = 'seasons' AND list_year >= 0 AND sex IN ('male', 'female')))"""
    cleaned_sql = build_statement("clean_performances").replace(
        "FROM raw_performances", f"FROM {source_sql}"
    )
    path_derived_cols = (
        "path_sex",
        "path_type",
        "normalized_discipline",
        "track_field",
    )
    columns, rows = outcomes[query].result()
    compared_cols = [name for name in columns if name not in path_derived_cols]
    expected = ask(f"SELECT {', '.join(compared_cols)} FROM ({cleaned_sql})")
    assert_same_rows(([row[name] for name in compared_cols] for row in rows), expected)
    trail_rows = [row for row in rows if row.discipline == "trail/mountain run"]
    events = {
        (row.path_type, row.normalized_discipline)
        for row in trail_rows
        if row.type == "off_road"
    }
    assert events == {("off", "road_trail-mountain_run")}


@pytest.mark.parametrize("query", [publishing.build_linked_results])
def test_linked_results_preserve_listings_and_assign_one_id_per_entity(
    outcomes, ask, query
):
    columns, rows = outcomes[query].result()
    persons = brute_force.resolve_persons(
        ask("SELECT DISTINCT competitor, dob, sex, nat_full FROM valid")
    )
    assert {row[3:7] for row in rows} == {(*row[4:7], row[2]) for row in persons}
    assert [(sum(row.listings for row in rows),)] == ask(
        "SELECT sum(listings) FROM valid"
    )
    assert len({row[3 : columns.index("city")] for row in rows}) == len(rows)
    for id_index, key_slice in enumerate([slice(3, 7), slice(10, 11), slice(6, 9)]):
        id_key_pairs = {(row[id_index], row[key_slice]) for row in rows}
        assert (
            len(id_key_pairs)
            == len(dict(id_key_pairs))
            == len({row[key_slice] for row in rows})
        )


@pytest.mark.parametrize("query", [maintenance.run_page_store])
def test_each_incremental_delivery_matches_full_recompute(outcomes, rough_dir, query):
    database = connect_duckdb(rough_dir)
    expected = []
    previous_counts = Counter()
    pages_sql = f"FROM '{rough_dir}/result_pages.parquet'"

    def count_by_scope(sql: str, condition: str = "true") -> Counter:
        return Counter(
            database.sql(sql).filter(condition).select("mode, list_year").fetchall()
        )

    for delivery, (start, end) in enumerate(maintenance.DELIVERY_PERIODS, start=1):
        arrived_sql = f"{pages_sql} WHERE stored_at < '{end or '9999-01-01'}'"
        database.execute(f"CREATE OR REPLACE VIEW result_pages AS {arrived_sql}")
        database.execute(
            f"CREATE OR REPLACE TABLE raw AS {build_statement('extract_performances')}"
        )
        cumulative = count_by_scope(arrived_sql)
        delivered = count_by_scope(
            arrived_sql, f"stored_at >= '{start or '0001-01-01'}'"
        )
        archived = count_by_scope(
            build_statement("archive_superseded_pages"), "status = 'archived'"
        )
        lists = count_by_scope(f"SELECT DISTINCT {', '.join(LIST_KEY)} FROM raw")
        published = count_by_scope(
            build_statement("published_rows").replace("raw_performances", "raw")
        )
        new = cumulative - previous_counts
        counts = [
            new,
            delivered - new,
            cumulative - archived,
            archived,
            lists,
            count_by_scope("FROM raw"),
        ]
        for mode, year in cumulative:
            dataset_rows = published[mode, None if mode == "all-time" else year]
            expected.append(
                (
                    delivery,
                    mode,
                    year,
                    *(counter[mode, year] for counter in counts),
                    dataset_rows,
                )
            )
        previous_counts = cumulative
    assert_same_rows(outcomes[query].result()[1], expected)


@pytest.mark.parametrize("query", [publishing.update_release])
def test_update_reports_diff_between_releases(outcomes, ask, query):
    def build_expected_release(raw_rows: str | None) -> tuple[dict, dict]:
        rows = ask(build_statement("combine_seasons", raw_rows))
        paths = {
            row[:3]: row[3]
            for row in ask(build_statement("split_season_dataset", raw_rows))
        }
        paths["combined", None, "combined"] = rows[0][0]
        records = (dict(zip(CLEANED_COLUMNS, row[1:])) for row in rows)
        return paths, brute_force.split_contents(records)

    (old_paths, old), (new_paths, new) = build_expected_release(
        None
    ), build_expected_release("refreshed_rows")
    actual = {row[:3]: row[3:] for row in outcomes[query].result()[1]}
    assert actual.keys() == old_paths.keys() | new_paths.keys()
    for key, (action, *details) in actual.items():
        paths = [old_paths.get(key), new_paths.get(key)]
        row_counters = old[key], new[key], new[key] - old[key], old[key] - new[key]
        assert details == [*paths, *(counter.total() for counter in row_counters)]
        update_action = (
            "unchanged" if (paths[0], old[key]) == (paths[1], new[key]) else "rewritten"
        )
        assert action == (
            "created" if not paths[0] else "deleted" if not paths[1] else update_action
        )


@pytest.mark.parametrize("query", [publishing.package_release])
def test_packaged_files_match_dataset_control_totals(outcomes, ask, query):
    published = ask(
        f"SELECT * EXCLUDE (mode, list_year) FROM ({build_statement('published_rows')})"
    )
    published += ask(build_statement("combine_seasons"))
    datasets = brute_force.group_by(published, lambda row: row[0])
    expected = []
    for name, rows in datasets.items():
        records = [dict(zip(CLEANED_COLUMNS, row[1:])) for row in rows]
        text = "".join(
            value for row in rows for value in row[1:] if isinstance(value, str)
        )
        invalid_mark_count = sum(
            record["mark_numeric"] == math.inf for record in records
        )
        total_score = sum(record["result_score"] or 0 for record in records)
        path = f"{'all-time' if name.startswith('top') else 'seasons'}/{name}"
        line_count = len(rows) + text.count("\n")
        expected.append(
            (
                path,
                len(rows),
                line_count,
                invalid_mark_count,
                total_score,
                len(text.encode()),
            )
        )
    assert_same_rows((row[:-1] for row in outcomes[query].result()[1]), expected)


@pytest.mark.parametrize("query", [athletes.medal_chances])
def test_probabilities_sum_to_one_winner_and_three_medals_per_final(
    outcomes, ask, query
):
    rows = outcomes[query].result()[1]
    finalists_sql = f"FROM ({build_statement('season_top_lists')}) WHERE place <= 8"
    expected = ask(f"SELECT * EXCLUDE (best_mark, best_date, nat_full) {finalists_sql}")
    assert_same_rows((row[:8] for row in rows), expected)
    for final in brute_force.group_by(rows, lambda row: row[:4]).values():
        assert {row.finalists for row in final} == {len(final)}
        assert all(0 <= row.win_chance <= row.medal_chance <= 1 for row in final)
        assert sum(row.win_chance for row in final) == pytest.approx(1, abs=1e-9)
        assert sum(row.medal_chance for row in final) == pytest.approx(
            min(3, len(final)), abs=1e-9
        )
