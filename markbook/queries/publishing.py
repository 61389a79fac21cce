"""Queries that publish datasets and report on them. Published rows are read back from storage."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import datasets, releases
from markbook.plans import linking, packaging, publishing, runs, updating
from markbook.plans.warehouse import Warehouse
from markbook.queries.inputs import DEFAULT_AS_OF, Inputs
from markbook.scope import BOTH, SEASONS, Scope
from markbook.session import run_concurrently
from markbook.sources.folder import Folder


def build_season_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one CSV dataset per list year."""
    warehouse = Warehouse(spark, output_dir)
    publishing.publish_seasons(warehouse, Inputs(spark, data_dir).cleaned())
    return publishing.read_seasons(warehouse)


def build_all_time_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the all-time lists as one deduplicated CSV dataset."""
    warehouse = Warehouse(spark, output_dir)
    publishing.publish_all_time(warehouse, Inputs(spark, data_dir).cleaned())
    return publishing.read_all_time(warehouse)


def combine_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the yearly datasets and combine them into one, named after its year range."""
    warehouse = Warehouse(spark, output_dir)
    publishing.combine_seasons(warehouse, Inputs(spark, data_dir).cleaned())
    return publishing.read_combined(warehouse)


def split_season_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the combined dataset by event kind, sex, type and discipline; return the manifest."""
    return publishing.split_seasons(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).cleaned()
    )


def split_all_time_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the all-time dataset by event kind, sex, type and discipline; return the manifest."""
    warehouse = Warehouse(spark, output_dir)
    return publishing.split_all_time(warehouse, Inputs(spark, data_dir).cleaned())


def dataset_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all datasets and splits, then report their stored sizes and row counts."""
    warehouse = Warehouse(spark, output_dir)
    cleaned_df = Inputs(spark, data_dir).cleaned()
    run_concurrently(
        spark,
        partial(publishing.split_seasons, warehouse, cleaned_df),
        partial(publishing.split_all_time, warehouse, cleaned_df),
    )
    return publishing.take_inventory(warehouse.datasets, warehouse.live)


def end_to_end(
    spark: SparkSession,
    data_dir: str,
    mode: str = BOTH,
    year: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline: extract rows from stored pages, clean them and publish datasets."""
    scope = Scope(mode, year)
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    runs.run_end_to_end(warehouse, inputs.pages(), inputs.countries(), scope)
    return scope.restrict(runs.read_published(warehouse))


def refresh_season(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load raw season rows, refresh one season from the pages, and return all yearly datasets."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.raw.overwrite(datasets.season_rows(inputs.raw()), Scope(SEASONS))
    runs.refresh_season(warehouse, inputs.pages(), inputs.countries(), as_of, year)
    return publishing.read_seasons(warehouse)


def update_release(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_AS_OF.year,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a release, refresh one season from the pages, and rewrite only affected outputs."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    publishing.split_seasons(warehouse, inputs.cleaned())
    season_scope = Scope(SEASONS, year)
    warehouse.raw.overwrite(inputs.raw(), season_scope)
    runs.run_end_to_end(warehouse, inputs.pages(), inputs.countries(), season_scope)
    return updating.update_release(warehouse)


def package_release(
    spark: SparkSession,
    data_dir: str,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the datasets, export each as a single CSV file, and return file statistics."""
    warehouse = Warehouse(spark, output_dir)
    cleaned_df = Inputs(spark, data_dir).cleaned()
    run_concurrently(
        spark,
        partial(publishing.combine_seasons, warehouse, cleaned_df),
        partial(publishing.publish_all_time, warehouse, cleaned_df),
    )
    destination = (
        Folder(spark, delivery_dir) if delivery_dir else warehouse.exports / "release"
    )
    return packaging.package_release(warehouse, destination)


def build_linked_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the results with person, venue and event IDs, merging spelling variants."""
    inputs = Inputs(spark, data_dir)
    folder = Warehouse(spark, output_dir).tables / "linked"
    return linking.publish_linked_results(inputs.cleaned(), inputs.countries(), folder)


def relay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all relay results, without the columns that do not apply to teams."""
    return datasets.relay_events(Inputs(spark, data_dir).cleaned()).drop("source_id")


def individual_events_by_sex(
    spark: SparkSession, data_dir: str, sex: str = "female"
) -> DataFrame:
    """Return all individual results for the given sex."""
    return datasets.individual_events(Inputs(spark, data_dir).cleaned(), sex).drop(
        "source_id"
    )


def size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable sizes for the dataset files of all past releases."""
    return releases.labelled_sizes(Inputs(spark, data_dir).table("dataset_listing"))


def list_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past release's year range and whether its combined dataset is up to date."""
    return releases.combined_dataset_state(
        Inputs(spark, data_dir).table("dataset_listing")
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly datasets each release added, dropped or resized, to detect data loss."""
    return releases.yearly_dataset_changes(
        Inputs(spark, data_dir).table("dataset_listing")
    )
