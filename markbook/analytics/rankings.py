"""Per-season athlete rankings, event depth and country standings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.performances import (
    ATHLETE_EVENT_KEY,
    EVENT_KEY,
    HAS_KNOWN_COUNTRY,
    IS_WIND_LEGAL,
    filter_rankable_rows,
)
from markbook.functions.disciplines import mark_sort_key
from markbook.scaling.evaluation import filter_computed
from markbook.scaling.ranking import quantile, value_at, value_positions
from markbook.schema import BIGINT, DATE, DOUBLE, INT, build_schema

SEASON_EVENT_KEY = ["season", *EVENT_KEY]
SEASON_LEADERS_SCHEMA = build_schema(
    [*SEASON_EVENT_KEY, "best_mark", "best_date", "competitor", "listings"],
    season=INT,
    best_mark=DOUBLE,
    best_date=DATE,
    listings=BIGINT,
)

SCORING_PLACES = 8
PERCENTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def season_top_lists(valid_df: DataFrame, places: int = 20) -> DataFrame:
    """Return the top ``places`` athletes per season and event, ranked by best wind-legal mark.

    Tied athletes share a rank and are all kept. Spark applies the rank limit in each task before
    the shuffle, so an event's partition receives only top-N candidates.
    """
    best_result = F.min(F.struct(mark_sort_key().alias("merit"), "date", "nat_full"))
    rank = F.rank().over(Window.partitionBy(*SEASON_EVENT_KEY).orderBy("best.merit"))
    return (
        valid_df.where("wind_legal")
        .groupBy(*ATHLETE_EVENT_KEY, "season")
        .agg(best_result.alias("best"), F.count("*").alias("performances"))
        .withColumn("place", rank)
        .where(F.col("place") <= places)
        .selectExpr(
            *SEASON_EVENT_KEY,
            "competitor",
            "dob",
            "place",
            "abs(best.merit) AS best_mark",
            "best.date AS best_date",
            "best.nat_full",
            "performances",
        )
    )


def compute_country_standings(valid_df: DataFrame) -> DataFrame:
    """Rank countries per season, awarding eight points for first in an event down to one for eighth."""
    medal_places = {"firsts": 1, "seconds": 2, "thirds": 3}
    return (
        season_top_lists(valid_df, SCORING_PLACES)
        .where(HAS_KNOWN_COUNTRY)
        .groupBy("season", "nat_full")
        .agg(
            F.expr(f"sum({SCORING_PLACES} + 1 - place) AS points"),
            F.count("*").alias("finalists"),
            *(
                F.expr(f"count_if(place = {place}) AS {name}")
                for name, place in medal_places.items()
            ),
        )
        .withColumn(
            "standing", F.expr("rank() OVER (PARTITION BY season ORDER BY points DESC)")
        )
    )


def compute_event_depth(valid_df: DataFrame) -> DataFrame:
    """Compute each event's 1st, 10th, 100th and median season best, plus the prior year's median."""
    season_bests_df = (
        valid_df.where("wind_legal")
        .groupBy(*ATHLETE_EVENT_KEY, "season")
        .agg(F.min(mark_sort_key()).alias("merit"))
    )
    ranks = {"best_mark": 1, "tenth_mark": 10, "hundredth_mark": 100}
    prior_year_window = (
        Window.partitionBy(*EVENT_KEY).orderBy("season").rangeBetween(-1, -1)
    )
    return (
        value_positions(season_bests_df, SEASON_EVENT_KEY, "merit")
        .groupBy(*EVENT_KEY, "season")
        .agg(
            F.max("total").alias("athletes"),
            *(
                F.abs(value_at("merit", rank)).alias(name)
                for name, rank in ranks.items()
            ),
            F.abs(quantile("merit", 0.5)).alias("median_mark"),
        )
        .withColumn("previous_median", F.max("median_mark").over(prior_year_window))
    )


def compute_mark_percentiles(
    valid_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate percentiles of the marks, in ascending order, per event and season."""
    percentiles = F.percentile_approx(
        "mark_numeric", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        valid_df.groupBy(*EVENT_KEY, "season")
        .agg(F.count("*").alias("performances"), percentiles.alias("marks"))
        .selectExpr(
            "*",
            *(f"marks[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
        )
        .drop("marks")
    )


def season_leaders(cleaned_df: DataFrame) -> DataFrame:
    """Return the best wind-legal mark per season and event, including relays. Supports streaming."""
    best_result = F.min(F.struct(mark_sort_key().alias("merit"), "date", "competitor"))
    return (
        filter_computed(filter_rankable_rows(cleaned_df), F.expr(IS_WIND_LEGAL))
        .groupBy(*SEASON_EVENT_KEY)
        .agg(best_result.alias("best"), F.count("*").alias("listings"))
        .selectExpr(
            *SEASON_EVENT_KEY,
            "abs(best.merit) AS best_mark",
            "best.date AS best_date",
            "best.competitor",
            "listings",
        )
    )
