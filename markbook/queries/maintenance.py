"""Queries that load a store from an input table, run a maintenance job, and report the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.plans import deliveries, maintenance
from markbook.plans.archive import archive_superseded
from markbook.plans.warehouse import Warehouse
from markbook.queries.inputs import DEFAULT_AS_OF, EDITED_OPTIONS_FILE, Inputs
from markbook.sources.configuration import merge_aliases

# The [start, end) range of stored_at for each delivery. Consecutive ranges overlap by a month.
DELIVERY_PERIODS = (
    (None, "2025-10-01"),
    ("2025-09-01", "2026-04-01"),
    ("2026-03-01", None),
)


def reset_season(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_AS_OF.year - 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Reopen a finished season (the previous one by default) and rebuild its lists from pages."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.raw.overwrite(inputs.raw())
    warehouse.finished_seasons.add(inputs.finished_seasons())
    return maintenance.reset_season(warehouse, inputs.pages(), year)


def alias_regroup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply user-defined discipline aliases to the cleaned store."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.cleaned.overwrite(inputs.cleaned())
    return maintenance.regroup(warehouse, merge_aliases(inputs.table("extra_aliases")))


def country_backfill(
    spark: SparkSession,
    data_dir: str,
    edited_file: str = EDITED_OPTIONS_FILE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the country names in the cleaned store from an edited registry."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.cleaned.overwrite(inputs.cleaned())
    return maintenance.relabel_countries(warehouse, inputs.countries(edited_file))


def archive_superseded_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the pages, archive those of superseded fetches, and report where each is stored."""
    warehouse = Warehouse(spark, output_dir)
    deliveries.add_pages(warehouse, Inputs(spark, data_dir).table("result_pages"))
    return archive_superseded(warehouse)


def run_page_store(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[tuple[str | None, str | None]] = DELIVERY_PERIODS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest each period's pages into one page store, run all stages, and return the run log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    countries = inputs.countries()
    for start, end in periods:
        pages = inputs.table("result_pages")
        pages = pages.where(F.col("stored_at") >= start) if start else pages
        pages = pages.where(F.col("stored_at") < end) if end else pages
        deliveries.ingest_delivery(warehouse, pages, countries)
    return deliveries.read_run_log(warehouse)
