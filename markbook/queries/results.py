"""Queries on events, countries and venues."""

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import conditions, participation, rankings, records, venues
from markbook.operators.cleaning import nullify_missing_tokens
from markbook.plans.warehouse import Warehouse, save
from markbook.queries.inputs import Inputs


def valid_performances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid individual results across all lists and save them for later analysis."""
    folder = Warehouse(spark, output_dir).tables / "valid_performances"
    return save(Inputs(spark, data_dir).valid(), folder)


def season_top_lists(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Rank the top athletes of every season and event by their best wind-legal mark."""
    return rankings.season_top_lists(Inputs(spark, data_dir).valid(), places)


def country_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's country standings from the top eight of every event."""
    return rankings.compute_country_standings(Inputs(spark, data_dir).valid())


def event_depth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season-over-season changes in each event's top marks and depth."""
    return rankings.compute_event_depth(Inputs(spark, data_dir).valid(countries=False))


def approx_mark_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate mark percentiles per event and season, for entry standards."""
    return rankings.compute_mark_percentiles(
        Inputs(spark, data_dir).valid(countries=False)
    )


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progression of the best known mark in each event."""
    return records.compute_record_progression(
        Inputs(spark, data_dir).valid(countries=False)
    )


def standing_record_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each performance with the overall and national records as of its date."""
    return records.compute_record_gaps(Inputs(spark, data_dir).valid())


def national_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's best wind-legal mark in every event, with all its holders."""
    return records.get_national_records(Inputs(spark, data_dir).valid())


def participation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count performances and athletes by season, sex, event type and country, with subtotals."""
    return participation.build_participation_cube(Inputs(spark, data_dir).valid())


def approx_distinct_athletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save athlete sketches per country and season, and estimate distinct counts from them."""
    folder = Warehouse(spark, output_dir).tables / "athlete_sketches"
    sketches = save(
        participation.build_athlete_sketches(Inputs(spark, data_dir).valid()), folder
    )
    return participation.estimate_athlete_counts(sketches)


def meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct competitions from consecutive days at one venue, and rate their strength."""
    return participation.reconstruct_meetings(Inputs(spark, data_dir).valid())


def frequent_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the venues that account for a large share of the listed results of each event type."""
    return participation.find_frequent_venues(
        nullify_missing_tokens(Inputs(spark, data_dir).raw())
    )


def canonical_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each stadium's spelling variants into one venue with a name, city and country."""
    inputs = Inputs(spark, data_dir)
    spellings = venues.match_spellings(nullify_missing_tokens(inputs.raw()))
    return venues.build_canonical_venues(spellings, inputs.countries())


def venue_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw venue string to its row in `canonical_venues`, for joining results to venues."""
    spellings = venues.match_spellings(
        nullify_missing_tokens(Inputs(spark, data_dir).raw())
    )
    return spellings.select("venue", "venue_id", "indoor", "listings")


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the same athletes' scores at home and abroad, by country."""
    return conditions.compute_home_advantage(Inputs(spark, data_dir).valid())


def wind_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of tailwind on marks using within-athlete comparisons."""
    return conditions.estimate_wind_effect(
        Inputs(spark, data_dir).valid(countries=False)
    )


def venue_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each venue's effect on performance, controlling for athlete ability."""
    return conditions.estimate_venue_effects(
        Inputs(spark, data_dir).valid(countries=False)
    )
