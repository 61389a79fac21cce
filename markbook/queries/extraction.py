"""Queries on stored pages and the raw lists extracted from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.labels import SITE_URL, page_url
from markbook.operators import extraction
from markbook.operators.history import changes_between_attempts
from markbook.plans import ingest
from markbook.plans.history import ListingHistory
from markbook.plans.warehouse import Warehouse
from markbook.queries.inputs import Inputs
from markbook.scaling.scratch import materialize, scalar
from markbook.scope import BOTH, Scope


def extract_performances(
    spark: SparkSession,
    data_dir: str,
    mode: str = BOTH,
    year: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract raw rows from each list's latest complete fetch and store them by list."""
    pages = Inputs(spark, data_dir).pages()
    return ingest.extract_lists(Warehouse(spark, output_dir), pages, Scope(mode, year))


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text of the results table from every fetched page."""
    return extraction.table_cells(Inputs(spark, data_dir).pages())


def list_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the list's last page for each fetch attempt and check for missing pages up to it."""
    return extraction.parse_attempts(Inputs(spark, data_dir).pages()).drop(
        "broken", "ready_at"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list's current snapshot and the number of newer failed or empty fetches."""
    attempts = materialize(extraction.parse_attempts(Inputs(spark, data_dir).pages()))
    return extraction.snapshot_overview(attempts)


def page_urls(spark: SparkSession, data_dir: str, site: str = SITE_URL) -> DataFrame:
    """Return the URL of every stored page, for provenance and for retrying failed pages."""
    pages = Inputs(spark, data_dir).table("result_pages")
    return pages.select("page_id", "ok", page_url(site).alias("url"))


def pages_to_refetch(
    spark: SparkSession, data_dir: str, site: str = SITE_URL
) -> DataFrame:
    """Return the page and URL to resume from for each list whose latest fetch is incomplete."""
    fetches = extraction.read_fetches(Inputs(spark, data_dir).pages())
    return extraction.first_missing_pages(fetches).withColumn("url", page_url(site))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results added and removed between consecutive fetches of each list."""
    return changes_between_attempts(
        extraction.read_fetches(Inputs(spark, data_dir).pages())
    )


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the history of when each result appeared on each list.

    The older half of the fetches is loaded first, then the newer half is merged incrementally.
    """
    pages, attempts = extraction.read_fetches(Inputs(spark, data_dir).pages())
    is_older = F.col("fetched_at") <= scalar(
        attempts, F.percentile_approx("fetched_at", 0.5)
    )
    history = ListingHistory(Warehouse(spark, output_dir))
    for batch_filter in (is_older, ~is_older):
        history.merge_fetches(extraction.Fetches(pages, attempts.where(batch_filter)))
    return history.read()


def upsert_raw_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw table into the store, upsert the extracted lists, and report on each list."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.raw.overwrite(inputs.raw())
    return ingest.upsert_lists(warehouse, extraction.extract(inputs.pages()))


def write_raw_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw table as one CSV file per list, and return the manifest."""
    return ingest.export_lists(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).raw()
    )
