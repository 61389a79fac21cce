"""Queries on uploaded folders of raw CSV lists."""

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import uploads
from markbook.plans import ingest
from markbook.plans.cleaning import clean_export, clean_uploads
from markbook.plans.warehouse import Warehouse
from markbook.queries.inputs import Inputs
from markbook.scope import ALL_TIME, BOTH, SEASONS, Scope
from markbook.sources.raw_lists import write_raw_lists

_PATH_PARTS = ["path_sex", "path_type", "path_discipline"]


def check_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and profile every uploaded file, and quarantine the unreadable ones."""
    return ingest.check_uploads(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).files()
    )


def scan_raw_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read uploaded season lists as strings, with year, sex, type and discipline from the path."""
    files = Inputs(spark, data_dir).files()
    parsed = ingest.open_uploaded_lists(
        Warehouse(spark, output_dir), files, Scope(SEASONS)
    )
    return uploads.file_rows(parsed, ["list_year", *_PATH_PARTS])


def scan_raw_all_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read uploaded all-time lists as strings, with sex, type and discipline from the path."""
    files = Inputs(spark, data_dir).files()
    parsed = ingest.open_uploaded_lists(
        Warehouse(spark, output_dir), files, Scope(ALL_TIME)
    )
    return uploads.file_rows(parsed, _PATH_PARTS)


def clean_csv_tree(
    spark: SparkSession, data_dir: str, mode: str = BOTH, output_dir: str | None = None
) -> DataFrame:
    """Clean the uploaded lists, grouped by path, and write each group sorted best mark first."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return clean_uploads(warehouse, inputs.files(), inputs.countries(), Scope(mode))


def clean_raw_export(
    spark: SparkSession, data_dir: str, mode: str = BOTH, output_dir: str | None = None
) -> DataFrame:
    """Export the raw lists as CSV, then clean the exported files as if they were uploads."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    export_folder = warehouse.exports / "raw_lists"
    write_raw_lists(inputs.raw(), export_folder)
    return clean_export(warehouse, export_folder, inputs.countries(), Scope(mode))


def path_row_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose path (used for cleaning) disagrees with their rows (used for splits)."""
    return uploads.path_mismatches(uploads.parse_lists(Inputs(spark, data_dir).files()))
