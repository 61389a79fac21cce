"""Jobs that track page fetching: which lists are due and which seasons are complete."""

from datetime import date

from pyspark.sql import DataFrame

from markbook.operators import coverage
from markbook.operators.extraction import parse_attempts
from markbook.plans.warehouse import Warehouse, save
from markbook.scaling.scratch import materialize
from markbook.scope import SEASONS, Scope


def expand_requests(
    warehouse: Warehouse, requests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the expected lists and write unknown-mode requests to ``reports/bad_requests``."""
    save(coverage.unknown_mode_requests(requests), warehouse.reports / "bad_requests")
    return coverage.expected_lists(requests, catalog)


def queue_due_lists(
    warehouse: Warehouse,
    requests: DataFrame,
    pages: DataFrame,
    catalog: DataFrame,
    as_of: date,
) -> DataFrame:
    """Overwrite ``state/fetch_queue`` with the lists that need refetching, and return it."""
    attempts = parse_attempts(coverage.filter_fetched_as_of(pages, as_of))
    due_lists = coverage.due_lists(
        coverage.expected_lists(requests, catalog), attempts, as_of
    )
    return save(due_lists, warehouse.state / "fetch_queue")


def register_completed_seasons(
    warehouse: Warehouse, pages: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Add fully fetched seasons to the registry and return the progress of every season."""
    attempts = parse_attempts(
        Scope(SEASONS).restrict(coverage.filter_fetched_as_of(pages, as_of))
    )
    progress = materialize(coverage.season_progress(attempts, catalog, as_of))
    warehouse.finished_seasons.add(progress.where("completed"))
    return progress
