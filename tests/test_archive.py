from markbook.plans.archive import archive_superseded
from markbook.plans.deliveries import add_pages
from tests.support import (
    make_attempt,
    data_files,
    make_complete_attempt,
    make_pages_df,
    collect_sorted_rows,
    stopped_at,
)


def test_archive_recovers_from_interruption_and_is_idempotent(warehouse):
    superseded = make_complete_attempt("2024-01-01", "A")
    current = make_complete_attempt("2024-02-01", "B")
    add_pages(
        warehouse, make_pages_df(superseded, current, make_attempt("2024-03-01", None))
    )
    with stopped_at(warehouse.pages, "replace"):
        archive_superseded(warehouse)

    statuses = ["archived", "archived", "in_force", "in_force", "kept"]
    assert collect_sorted_rows(archive_superseded(warehouse), "page_id", "status") == [
        *enumerate(statuses)
    ]
    files_before = data_files(warehouse.root)
    archive_superseded(warehouse)
    assert data_files(warehouse.root) == files_before
