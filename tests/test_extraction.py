from datetime import date, datetime

import pytest

from markbook.operators import coverage, extraction
from markbook.operators.history import changes_between_attempts
from markbook.plans import fetching
from markbook.plans.backfill import Backfill
from markbook.plans.history import ListingHistory
from markbook.schema import CATALOG_KEY, RUN_REQUESTS
from tests.support import (
    ALL_TIME_LIST,
    assert_same_rows,
    make_attempt,
    data_files,
    make_complete_attempt,
    list_page,
    make_pages_df,
    make_raw_df,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("spark")

AS_OF = date(2026, 6, 30)
END_PAGE = list_page()
SHORT_ROWS_PAGE = END_PAGE.replace(
    "<tbody>", "<tbody><tr>" + "<td>x</td>" * 10 + "</tr>"
)


def test_rendered_rows_round_trip():
    names = ["A & B <i>", 'O\'NÉILL "Jr"', "", "NA", "twice", "twice"]
    pages_df = make_pages_df(make_attempt("2025-01-01", list_page(*names), END_PAGE))
    assert_same_rows(
        extraction.extract(pages_df),
        make_raw_df(*({"competitor": name} for name in names)),
    )


def test_attempts_are_validated_up_to_first_empty_page():
    page = list_page("A")
    duplicate_page_attempt = make_attempt("2025-01-04", page, page, END_PAGE)
    duplicate_page_attempt[1]["page"] = 1
    pages_df = make_pages_df(
        make_attempt("2025-01-01", page, SHORT_ROWS_PAGE, page, END_PAGE, page, None),
        make_attempt("2025-01-02", page, None, END_PAGE),
        make_attempt("2025-01-03", page, page),
        duplicate_page_attempt,
        make_attempt("2025-01-05", END_PAGE),
    )
    attempts_df = extraction.parse_attempts(pages_df).orderBy("fetched_at")
    status_df = attempts_df.select(
        "pages_failed", "end_page", "complete", "usable_rows", "broken"
    )
    assert status_df.collect() == [
        (1, 4, True, 2, False),
        (1, 3, False, 0, True),
        (0, None, False, 0, False),
        (0, 3, False, 0, False),
        (0, 1, True, 0, False),
    ]


@pytest.mark.usefixtures("either_scale")
def test_failed_or_empty_refetch_preserves_previous_rows():
    pages_df = make_pages_df(
        make_complete_attempt("2025-01-01", "Oldest"),
        make_complete_attempt("2025-01-02", "A", "B"),
        make_attempt("2025-01-03", list_page("Partial"), None),
        make_complete_attempt("2025-01-04"),
    )
    assert collect_sorted_values(extraction.extract(pages_df), "competitor") == [
        "A",
        "B",
    ]


CHURN_ATTEMPTS = [
    make_complete_attempt("2025-01-01T08:00", "Stays", "Returns", "Returns"),
    make_complete_attempt("2025-01-01T09:00", "Stays"),
    make_attempt("2025-01-02", list_page("Never complete")),
    make_complete_attempt("2025-01-03", "Stays", "Returns"),
]


def test_changes_between_attempts():
    changes_df = changes_between_attempts(
        extraction.read_fetches(make_pages_df(*CHURN_ATTEMPTS))
    )
    assert collect_sorted_rows(
        changes_df, "previous_fetched_at", "added", "removed", "kept"
    ) == [
        (datetime(2025, 1, 1, 8), 0, 1, 1),
        (datetime(2025, 1, 1, 9), 1, 0, 1),
        (None, 2, 0, 0),
    ]


def test_history_merge_is_incremental_and_idempotent(warehouse):
    history = ListingHistory(warehouse)
    history.merge(make_pages_df(*CHURN_ATTEMPTS[:2]))
    history.merge(make_pages_df(*CHURN_ATTEMPTS[1:]))
    files_before = data_files(warehouse.tables)
    history.merge(make_pages_df(*CHURN_ATTEMPTS))
    assert data_files(warehouse.tables) == files_before
    assert collect_sorted_rows(
        history.read(), "competitor", "valid_from", "valid_to"
    ) == [
        ("Returns", datetime(2025, 1, 1, 8), datetime(2025, 1, 1, 9)),
        ("Returns", datetime(2025, 1, 3), None),
        ("Stays", datetime(2025, 1, 1, 8), None),
    ]
    assert collect_sorted_values(
        history.lists_at(datetime(2025, 1, 1, 9)), "competitor"
    ) == ["Stays"]


@pytest.mark.parametrize("order", [(0, 2, 1), (2, 1, 0), (1, 2, 0)])
def test_history_is_independent_of_merge_order(warehouse, order):
    snapshots = [("A", "C"), ("B", "C"), ("A", "C"), ("A", "B"), ("B", "C")]
    fetches = [
        make_complete_attempt(f"2025-01-0{day}", *names)
        for day, names in enumerate(snapshots, start=1)
    ]
    batches = [fetches[:1], fetches[1::2], fetches[2::2]]
    history = ListingHistory(warehouse)
    for index in order:
        history.merge(make_pages_df(*batches[index]))
    intervals_df = history.read().selectExpr(
        "competitor", "day(valid_from)", "day(valid_to)"
    )
    assert collect_sorted_rows(intervals_df) == [
        ("A", 1, 2),
        ("A", 3, 5),
        ("B", 2, 3),
        ("B", 4, None),
        ("C", 1, 4),
        ("C", 5, None),
    ]


def requests(*mode_year_pairs: tuple[str | None, int | None]):
    common_fields = {"source_id": 1, "requested_at": datetime(2026, 5, 1)}
    rows = (
        common_fields | {"request_id": request_id, "mode": mode, "list_year": year}
        for request_id, (mode, year) in enumerate(mode_year_pairs)
    )
    return table(RUN_REQUESTS, rows)


def catalog(*sexes: str):
    return make_raw_df(*({"sex": sex} for sex in sexes)).select(*CATALOG_KEY)


def test_due_lists_are_queued_with_reason(spark, warehouse):
    requests_df = requests(
        (None, None), ("Seasons", 1999), *(("seasons", y) for y in range(2020, 2024))
    )
    pages_df = make_pages_df(
        make_complete_attempt("2026-07-01", "Too late", list_year=2020),
        make_attempt("2025-01-01", None, list_year=2021),
        make_complete_attempt("2022-12-31T23:59", "In season", list_year=2022),
        make_complete_attempt("2024-01-01", list_year=2023),
        make_complete_attempt("2026-06-29T23:59", "Yesterday", **ALL_TIME_LIST),
    )
    due_df = fetching.queue_due_lists(
        warehouse, requests_df, pages_df, catalog("male"), AS_OF
    )
    assert collect_sorted_rows(due_df, "list_year", "reason") == [
        (2020, "never_fetched"),
        (2021, "incomplete"),
        (2022, "stale"),
        (2026, "current_year"),
        (None, "stale"),
    ]
    assert collect_sorted_values(
        coverage.unknown_mode_requests(requests_df), "mode"
    ) == ["Seasons"]


def test_completed_seasons_are_registered_once(warehouse):
    pages_df = make_pages_df(
        make_complete_attempt("2025-01-01"),
        make_complete_attempt("2025-06-01", "A", list_year=2025),
    )
    for _ in range(2):
        fetching.register_completed_seasons(warehouse, pages_df, catalog("male"), AS_OF)
    assert collect_sorted_rows(warehouse.finished_seasons.read()) == [(1, 2024)]


def test_backfill_resumes_without_reprocessing_or_losing_lists(warehouse, monkeypatch):
    def resume_backfill() -> Backfill:
        backfill = Backfill(warehouse, AS_OF)
        backfill.enqueue(
            requests(("seasons", 2024), ("seasons", 2026)), catalog("male", "female")
        )
        return backfill

    def raise_interrupted(*_):
        raise InterruptedError

    initial_attempts = [
        make_complete_attempt("2025-01-01", "First"),
        make_attempt("2025-01-01", None, sex="female"),
    ]
    later_attempts = [
        make_complete_attempt("2025-02-01", "Refetched"),
        make_complete_attempt("2025-02-01", sex="female"),
    ]
    backfill = resume_backfill()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.backfill_queue, "replace", raise_interrupted)
        backfill.work(make_pages_df(*initial_attempts), [2024])

    resume_backfill().work(make_pages_df(*initial_attempts), [2024])
    assert collect_sorted_rows(
        backfill.status(), "sex", "status", "tries", "season_done"
    ) == [
        ("female", "pending", 1, False),
        ("male", "written", 1, False),
    ]
    assert warehouse.finished_seasons.read().isEmpty()

    resume_backfill().work_year_by_year(
        make_pages_df(*initial_attempts, *later_attempts)
    )
    assert collect_sorted_rows(backfill.status(), "status", "tries") == [
        ("empty", 2),
        ("written", 1),
    ]
    assert collect_sorted_values(warehouse.raw.read(), "competitor") == ["First"]
    assert collect_sorted_rows(warehouse.finished_seasons.read()) == [(1, 2024)]
