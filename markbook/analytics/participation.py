"""Participation metrics: athlete counts, frequent venues and meetings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.performances import (
    ATHLETE_KEY,
    ATHLETE_EVENT_KEY,
    EVENT_KEY,
    HAS_KNOWN_COUNTRY,
)
from markbook.scaling.joins import null_safe_join, join_summary
from markbook.scaling.ranking import top_values_per_group
from markbook.scaling.scratch import materialize

MEETING_KEY = ["venue", "first_date", "last_date"]
STRENGTH_TOP_N = 10

# 2**14 registers give a standard error of 0.8% in at most 8 KiB per sketch.
SKETCH_BITS = 14


def build_participation_cube(valid_df: DataFrame) -> DataFrame:
    """Build a cube of performances, exact athlete counts and scores by season, sex, type and country.

    Each athlete has one sex, so distinct athlete counts are additive over that dimension. Only the
    other three need a row per athlete and subtotal, which halves the largest shuffle.
    """
    non_additive_dims = ["season", "type", "nat_full"]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("performances", "scored", "score_sum")),
        F.max("top_score").alias("top_score"),
    ]

    def add_subtotal_rows(df: DataFrame, dimension: str) -> DataFrame:
        return df.withColumn(dimension, F.expr(f"explode(array({dimension}, NULL))"))

    athlete_stats_df = valid_df.groupBy(*ATHLETE_KEY, *non_additive_dims).agg(
        F.count("*").alias("performances"),
        F.count("result_score").alias("scored"),
        F.sum("result_score").alias("score_sum"),
        F.max("result_score").alias("top_score"),
    )
    for dimension in non_additive_dims:
        athlete_stats_df = add_subtotal_rows(athlete_stats_df, dimension)
    return (
        add_subtotal_rows(
            athlete_stats_df.groupBy(*ATHLETE_KEY, *non_additive_dims).agg(*agg_exprs),
            "sex",
        )
        .groupBy("season", "sex", "type", "nat_full")
        .agg(F.count("*").alias("athletes"), *agg_exprs)
        .selectExpr(
            "season",
            "sex",
            "type",
            "nat_full",
            "performances",
            "athletes",
            "try_divide(score_sum, scored) AS mean_score",
            "top_score",
        )
    )


def build_athlete_sketches(valid_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the athletes in each country and season."""
    return valid_df.groupBy("nat_full", "season").agg(
        F.count("*").alias("performances"),
        F.hll_sketch_agg(F.xxhash64(*ATHLETE_KEY), SKETCH_BITS).alias("sketch"),
    )


def estimate_athlete_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct athletes from `build_athlete_sketches` output, cubed by country and season."""
    return sketches_df.cube("nat_full", "season").agg(
        F.sum("performances").alias("performances"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("athletes"),
    )


def find_frequent_venues(typed_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find venues that account for at least ``min_share`` of an event type's listings.

    Counts are exact, since partial aggregation already reduces each task's rows to venue counts.
    """
    counts_df = (
        typed_df.dropna(subset=["type", "venue"]).groupBy("type", "venue").count()
    )
    totals_df = counts_df.groupBy("type").agg(F.sum("count").alias("type_rows"))
    return (
        counts_df.join(totals_df, "type")
        .where(F.expr("count / type_rows") >= min_share)
        .selectExpr("type", "venue", "type_rows", "count AS listings")
    )


def _sessionize_venue_days(df: DataFrame) -> DataFrame:
    """Group each venue's consecutive dates into sessions and add the session start and end dates."""
    day_number = F.row_number().over(Window.partitionBy("venue").orderBy("date"))
    session_window = Window.partitionBy("venue", "run")
    return (
        df.select("venue", "date")
        .distinct()
        .withColumn("run", F.date_sub("date", day_number))
        .select(
            "venue",
            "date",
            F.min("date").over(session_window).alias("first_date"),
            F.max("date").over(session_window).alias("last_date"),
        )
    )


def reconstruct_meetings(valid_df: DataFrame) -> DataFrame:
    """Infer meetings from consecutive days at a venue; ``strength`` is the sum of the top ten scores."""
    with_venue_df = valid_df.dropna(subset="venue")
    performances_df = materialize(
        with_venue_df.select(
            *ATHLETE_EVENT_KEY, "venue", "date", "nat_full", "result_score"
        )
    )
    sessionized_df = join_summary(
        performances_df, _sessionize_venue_days(performances_df), ["venue", "date"]
    )
    counts_df = sessionized_df.groupBy(*MEETING_KEY).agg(
        F.count_distinct(F.struct(*ATHLETE_KEY)).alias("athletes"),
        F.count_distinct(*EVENT_KEY).alias("events"),
        F.expr(f"count(DISTINCT if({HAS_KNOWN_COUNTRY}, nat_full, NULL)) AS countries"),
    )
    top_scores_df = top_values_per_group(
        sessionized_df, MEETING_KEY, "result_score", STRENGTH_TOP_N
    )
    return null_safe_join(counts_df, top_scores_df, MEETING_KEY).selectExpr(
        *MEETING_KEY,
        "row_count AS performances",
        "athletes",
        "events",
        "countries",
        """if(size(largest) > 0, aggregate(largest, 0L, (total, score) -> total + score), NULL)
           AS strength""",
    )
