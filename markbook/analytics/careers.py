"""Career analytics: best marks, rolling form, age curves, nationality changes and retention.

Athlete keys with a null birth date can be heavily skewed, so each analysis aggregates by season or
day before applying window functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.performances import (
    ATHLETE_KEY,
    ATHLETE_EVENT_KEY,
    EVENT_KEY,
    HAS_KNOWN_COUNTRY,
)
from markbook.functions.dates import compute_age
from markbook.functions.disciplines import mark_sort_key
from markbook.operators.audits import PLAUSIBLE_AGE
from markbook.scaling.evaluation import filter_computed
from markbook.scaling.ranking import top_values_per_group, quantile, value_positions

FORM_WINDOW_DAYS = 365
FORM_TOP_N = 5
JUNIOR_ENTRY_AGES = (10, 19)


def get_personal_bests(valid_df: DataFrame) -> DataFrame:
    """Return each athlete's best wind-legal mark per event, its first date and venue, and career totals."""
    venue_is_null = F.isnull("venue").alias("nowhere")
    sort_key = F.struct(mark_sort_key().alias("merit"), "date", venue_is_null, "venue")
    return (
        valid_df.where("wind_legal")
        .groupBy(*ATHLETE_EVENT_KEY)
        .agg(
            F.min(sort_key).alias("best"),
            F.count("*").alias("performances"),
            F.count_distinct("season").alias("seasons"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(
            *ATHLETE_EVENT_KEY,
            F.expr("abs(best.merit) AS best_mark"),
            F.expr("best.date AS best_date"),
            F.expr("best.venue AS best_venue"),
            compute_age(F.col("best.date"), F.col("dob")).alias("age_at_best"),
            "performances",
            "seasons",
            "first_date",
            "last_date",
        )
    )


def get_season_bests(valid_df: DataFrame) -> DataFrame:
    """Return each athlete's best wind-legal mark per event and season, compared with prior seasons."""
    career_window = Window.partitionBy(*ATHLETE_EVENT_KEY).orderBy("season")
    prior_seasons_window = career_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        valid_df.where("wind_legal")
        .groupBy(*ATHLETE_EVENT_KEY, "season")
        .agg(F.min(mark_sort_key()).alias("merit"))
        .withColumns(
            {
                "previous_season": F.lag("season").over(career_window),
                "previous_merit": F.lag("merit").over(career_window),
                "earlier_merit": F.min("merit").over(prior_seasons_window),
            }
        )
        .selectExpr(
            *ATHLETE_EVENT_KEY,
            "season",
            "abs(merit) AS season_best",
            "previous_season",
            "abs(previous_merit) AS previous_best",
            "abs(least(merit, earlier_merit)) AS career_best",
            "coalesce(merit < earlier_merit, true) AS is_personal_best",
        )
    )


def compute_rolling_form(valid_df: DataFrame) -> DataFrame:
    """Average each athlete's top five scores over the trailing 365 days, per event and competition day."""
    scored_df = valid_df.dropna(subset="result_score")
    daily_df = top_values_per_group(
        scored_df, [*ATHLETE_EVENT_KEY, "date"], "result_score", FORM_TOP_N
    )
    rolling_window = (
        Window.partitionBy(*ATHLETE_EVENT_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - FORM_WINDOW_DAYS, 0)
    )
    return (
        daily_df.withColumns(
            {
                "results": F.sum("row_count").over(rolling_window),
                "scores": F.collect_list("largest").over(rolling_window),
            }
        )
        .withColumn(
            "best", F.slice(F.sort_array(F.flatten("scores"), asc=False), 1, FORM_TOP_N)
        )
        .selectExpr(
            *ATHLETE_EVENT_KEY,
            "date",
            "results",
            "aggregate(best, 0L, (total, score) -> total + score) / size(best) AS form_score",
        )
    )


def filter_scored_with_valid_age(valid_df: DataFrame) -> DataFrame:
    """Keep performances that have a score and a plausible age."""
    return filter_computed(
        valid_df, F.expr(f"result_score IS NOT NULL AND {PLAUSIBLE_AGE}")
    )


def compute_age_curves(valid_df: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of athletes' best scores per event and age."""
    event_age_key = [*EVENT_KEY, "age_at_event"]
    best_scores_df = (
        filter_scored_with_valid_age(valid_df)
        .groupBy(*ATHLETE_EVENT_KEY, "age_at_event")
        .agg(F.max("result_score").cast("double").alias("score"))
    )
    quartiles = {"q1_score": 0.25, "median_score": 0.5, "q3_score": 0.75}
    return (
        value_positions(best_scores_df, event_age_key, "score")
        .groupBy(*event_age_key)
        .agg(
            F.max("total").alias("athletes"),
            F.expr("sum(score * tied) / max(total) AS mean_score"),
            *(
                quantile("score", probability).alias(name)
                for name, probability in quartiles.items()
            ),
        )
    )


def find_nationality_changes(valid_df: DataFrame) -> DataFrame:
    """Find dates on which an athlete's country changed from their previous competition day."""
    athlete_window = Window.partitionBy(*ATHLETE_KEY).orderBy("change_date")
    return (
        filter_computed(valid_df, F.expr(f"dob IS NOT NULL AND {HAS_KNOWN_COUNTRY}"))
        .groupBy(*ATHLETE_KEY, F.expr("date AS change_date"))
        .agg(F.min("nat_full").alias("to_country"))
        .select(
            *ATHLETE_KEY,
            "change_date",
            F.lag("change_date").over(athlete_window).alias("previous_date"),
            F.lag("to_country").over(athlete_window).alias("from_country"),
            "to_country",
        )
        .where("from_country != to_country")
    )


def compute_junior_retention(valid_df: DataFrame) -> DataFrame:
    """Compute per-season retention for each cohort of juniors, grouped by debut year and sex."""
    cohort_window = Window.partitionBy("cohort", "sex")
    return (
        valid_df.groupBy(*ATHLETE_KEY, "season")
        .agg(F.min("date").alias("opener"))
        .withColumn("debut", F.min("opener").over(Window.partitionBy(*ATHLETE_KEY)))
        .where(compute_age(F.col("debut"), F.col("dob")).between(*JUNIOR_ENTRY_AGES))
        .withColumn("cohort", F.year("debut"))
        .groupBy("cohort", "sex", F.expr("season - cohort AS years_after"))
        .agg(F.count("*").alias("active"))
        # The whole cohort is active in its debut season, so the maximum count is the cohort size.
        .withColumn("cohort_size", F.max("active").over(cohort_window))
        .selectExpr(
            "cohort",
            "sex",
            "years_after",
            "cohort_size",
            "active",
            "active / cohort_size AS retention",
        )
    )
