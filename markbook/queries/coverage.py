"""Fetch coverage queries: which lists have been fetched and which are still due."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import coverage
from markbook.plans import fetching
from markbook.plans.backfill import Backfill
from markbook.plans.warehouse import Warehouse
from markbook.queries.inputs import DEFAULT_AS_OF, Inputs


def expected_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the run requests against the catalog into the expected lists."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return fetching.expand_requests(warehouse, inputs.requests(), inputs.catalog())


def missing_lists(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue the expected lists that need refetching, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return fetching.queue_due_lists(
        warehouse, inputs.requests(), inputs.pages(), inputs.catalog(), as_of
    )


def open_seasons(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the requested seasons that are unfinished; the current year is always open."""
    inputs = Inputs(spark, data_dir)
    return coverage.open_seasons(inputs.requests(), inputs.finished_seasons(), as_of)


def completed_seasons(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Identify fully fetched seasons from the stored pages and register them."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return fetching.register_completed_seasons(
        warehouse, inputs.pages(), inputs.catalog(), as_of
    )


def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue and process the lists of open past seasons, then return the queue status.

    The backfill is committed in two runs. The first processes the older years, and the second
    resumes from the persisted queue.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.finished_seasons.add(inputs.finished_seasons())
    backfill = Backfill(warehouse, as_of)
    backfill.enqueue(inputs.requests(), inputs.catalog())
    years = backfill.pending_years()
    pages = inputs.pages()
    backfill.work(pages, years[: len(years) // 2])

    resumed = Backfill(warehouse, as_of)
    resumed.work(pages, years[len(years) // 2 :])
    return resumed.status()
