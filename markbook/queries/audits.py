"""Data quality queries on the raw table."""

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import conditions
from markbook.operators import audits
from markbook.queries.inputs import EDITED_OPTIONS_FILE, Inputs
from markbook.scaling.partitioning import repartition_small_scan


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, missing and invalid data per source and list year."""
    inputs = Inputs(spark, data_dir)
    return audits.quality_report(
        repartition_small_scan(inputs.raw()), inputs.countries()
    )


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched country codes so that they can be added to the registry."""
    inputs = Inputs(spark, data_dir)
    return audits.unknown_country_codes(inputs.raw(), inputs.countries())


def rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source ranks with mark order to detect missing rows and misparsed marks."""
    return audits.rank_mismatches(Inputs(spark, data_dir).cleaned(countries=False))


def age_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitors whose age is implausible or too high for their junior list."""
    return audits.age_problems(Inputs(spark, data_dir).cleaned(countries=False))


def all_time_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each result on an all-time list also appears on the season lists."""
    return audits.reconcile_all_time(Inputs(spark, data_dir).cleaned(countries=False))


def mark_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric marks that are implausible for their event."""
    return conditions.find_mark_outliers(Inputs(spark, data_dir).valid(countries=False))


def catalog_change_impact(
    spark: SparkSession, data_dir: str, edited_file: str = EDITED_OPTIONS_FILE
) -> DataFrame:
    """Report how much stored data is affected by each difference between two catalogs."""
    inputs = Inputs(spark, data_dir)
    return audits.catalog_impact(
        inputs.raw(), inputs.catalog(), inputs.catalog(edited_file)
    )
