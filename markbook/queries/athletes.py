"""Queries on athlete careers, rivalries and identities."""

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import (
    birthdays,
    careers,
    finals,
    identity,
    rivalry,
    scouting,
    strength,
)
from markbook.queries.inputs import Inputs


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's best mark and career summary per event."""
    return careers.get_personal_bests(Inputs(spark, data_dir).valid(countries=False))


def season_best_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's best mark per season and flag personal bests."""
    return careers.get_season_bests(Inputs(spark, data_dir).valid(countries=False))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's form per competition day from the trailing year's best scores."""
    return careers.compute_rolling_form(Inputs(spark, data_dir).valid(countries=False))


def age_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores by age for each event."""
    return careers.compute_age_curves(Inputs(spark, data_dir).valid(countries=False))


def nationality_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find athletes who later competed for another country."""
    return careers.find_nationality_changes(Inputs(spark, data_dir).valid())


def junior_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of each junior cohort in later seasons."""
    return careers.compute_junior_retention(
        Inputs(spark, data_dir).valid(countries=False)
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct races from finishing positions and compute head-to-head records."""
    return rivalry.head_to_head(Inputs(spark, data_dir).valid(countries=False))


def athlete_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank athletes within each event by head-to-head wins, weighted by opponent strength."""
    return strength.compute_athlete_strength(
        Inputs(spark, data_dir).valid(countries=False)
    )


def athlete_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities across spelling variants, missing birth dates and country changes."""
    return identity.resolve_athlete_identities(Inputs(spark, data_dir).valid())


def merged_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `personal_bests` after resolving misspelled names and missing birth dates."""
    return careers.get_personal_bests(
        identity.canonicalize_athletes(Inputs(spark, data_dir).valid())
    )


def similar_athlete_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicate athletes by fuzzy matching names within each country."""
    return identity.find_similar_names(Inputs(spark, data_dir).valid())


def unusual_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag seasons in which an athlete improved far more than peers of the same age."""
    return scouting.find_unusual_improvements(
        Inputs(spark, data_dir).valid(countries=False)
    )


def comparable_athletes(
    spark: SparkSession, data_dir: str, matches: int = 5
) -> DataFrame:
    """Find each athlete's most similar predecessors by score, with their later performance."""
    return scouting.find_comparable_athletes(
        Inputs(spark, data_dir).valid(countries=False), matches
    )


def event_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of events that share athletes, with the conversion factor between marks."""
    return scouting.compute_event_conversions(
        Inputs(spark, data_dir).valid(countries=False)
    )


def medal_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate win and medal probabilities for a final of each season's top eight athletes."""
    return finals.compute_medal_probabilities(
        Inputs(spark, data_dir).valid(countries=False)
    )


def relative_age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether athletes born early in the year are listed more often and score higher."""
    return birthdays.compute_relative_age_effect(
        Inputs(spark, data_dir).valid(countries=False)
    )
