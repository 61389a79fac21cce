"""The cleaning job and a report for each cleaning rule.

The reports aggregate by distinct input value first, so that each value is converted only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.numbers import classify_mark
from markbook.functions.venues import venue_code
from markbook.operators import cleaning, datasets
from markbook.plans.cleaning import clean_lists, export_groups
from markbook.plans.warehouse import Warehouse
from markbook.queries.inputs import Inputs
from markbook.scaling.evaluation import compile_apart
from markbook.scaling.partitioning import repartition_small_scan
from markbook.schema import GROUP_KEY
from markbook.scope import BOTH, Scope


def _count_by(inputs: Inputs, *columns: str) -> DataFrame:
    normalized = cleaning.nullify_missing_tokens(inputs.raw().select(*columns))
    return compile_apart(
        normalized.groupBy(*columns).agg(F.count("*").alias("row_count"))
    )


def discipline_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the configuration into the disciplines available for each sex and age category."""
    return Inputs(spark, data_dir).catalog()


def country_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the configuration into the registry of country codes and names."""
    return Inputs(spark, data_dir).countries()


def clean_performances(
    spark: SparkSession, data_dir: str, mode: str = BOTH, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw rows into the typed 21-column table and store it by discipline group."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return clean_lists(
        warehouse, repartition_small_scan(inputs.raw()), inputs.countries(), Scope(mode)
    )


def write_cleaned_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each cleaned discipline group as CSV, best mark first, and return the manifest."""
    return export_groups(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).cleaned()
    )


def type_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens with nulls and cast wind and score to numeric types."""
    return cleaning.cast_columns(Inputs(spark, data_dir).raw())


def normalize_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name of each discipline slug and the category of each event type."""
    slugs = cleaning.with_event(
        _count_by(Inputs(spark, data_dir), "discipline", "type")
    )
    return slugs.select(
        "discipline", "type", "normalized_discipline", "track_field", "row_count"
    )


def parse_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric value of each raw mark, distinguishing invalid from missing marks."""
    marks = cleaning.with_mark(_count_by(Inputs(spark, data_dir), "mark"))
    status = classify_mark(F.col("mark_numeric")).alias("status")
    return marks.select("mark", "mark_numeric", status, "row_count")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed dates, age and season for each pair of raw birth and event dates."""
    date_pairs = _count_by(Inputs(spark, data_dir), "dob", "date")
    parsed = cleaning.with_dates(
        date_pairs.selectExpr("dob AS dob_text", "date AS date_text", "*")
    )
    return parsed.select(
        "dob_text", "date_text", "dob", "date", "age_at_event", "season", "row_count"
    )


def nationality_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country name for each nationality code."""
    inputs = Inputs(spark, data_dir)
    codes = _count_by(inputs, "nationality")
    resolved = cleaning.with_country(
        codes, inputs.countries(), "nat_full", F.lower("nationality")
    )
    return resolved.select("nationality", "nat_full", "row_count")


def venue_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country code extracted from each venue string and its country name."""
    inputs = Inputs(spark, data_dir)
    venues = _count_by(inputs, "venue").withColumn(
        "venue_code", venue_code(F.col("venue"))
    )
    code = F.lower("venue_code")
    resolved = cleaning.with_country(venues, inputs.countries(), "venue_country", code)
    return resolved.select("venue", "venue_code", "venue_country", "row_count")


def best_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank performances best first per year, sex and discipline, including country and age."""
    output_columns = [
        "rank",
        "mark",
        "mark_numeric",
        "competitor",
        "nat_full",
        "age_at_event",
        "date",
    ]
    ranked = datasets.with_sort_position(Inputs(spark, data_dir).cleaned())
    return ranked.select(*GROUP_KEY, "sort_pos", *output_columns)


def merge_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the lists of age and implement variants merge into discipline groups."""
    normalized = cleaning.nullify_missing_tokens(Inputs(spark, data_dir).raw())
    return datasets.merged_groups(cleaning.with_event(normalized))
