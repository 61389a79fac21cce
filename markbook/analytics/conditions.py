"""External factors that affect marks: data entry errors, wind, home advantage and venue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.performances import (
    ATHLETE_EVENT_KEY,
    EVENT_KEY,
    HAS_KNOWN_COUNTRY,
    IS_OUTLIER,
    PERFORMANCE_KEY,
    with_median_mark,
)
from markbook.operators.cleaning import UNKNOWN_COUNTRY
from markbook.scaling.graph import WeightedEdges
from markbook.scaling.joins import join_summary
from markbook.scaling.scratch import materialize, with_unique_id, scalar

# A series is one athlete's results in one event and season. Form is assumed constant within it.
SERIES_KEY = [*ATHLETE_EVENT_KEY, "season"]

# Number of zero-effect pseudo-observations used to shrink each venue's effect towards zero.
VENUE_PRIOR_ROWS = 10
_PASSES_PER_CHECKPOINT = 3


def find_mark_outliers(valid_df: DataFrame) -> DataFrame:
    """Find performances below half or above twice their event's median mark."""
    return (
        with_median_mark(materialize(valid_df.select(*PERFORMANCE_KEY)))
        .where(IS_OUTLIER)
        .selectExpr(
            *PERFORMANCE_KEY,
            "median_mark",
            "mark_numeric / median_mark AS ratio",
            "if(mark_numeric < median_mark, 'low', 'high') AS side",
        )
    )


def estimate_wind_effect(valid_df: DataFrame) -> DataFrame:
    """Estimate the change in mark per m/s of tailwind using within-series regression."""
    return (
        with_median_mark(
            materialize(valid_df.select(*SERIES_KEY, "mark_numeric", "wind"))
        )
        .where(f"wind BETWEEN -10 AND 10 AND NOT ({IS_OUTLIER})")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("performances"),
            F.expr("min(wind) < max(wind) AS wind_varies"),
            F.regr_sxy("mark_numeric", "wind").alias("sxy"),
            F.regr_sxx("mark_numeric", "wind").alias("sxx"),
        )
        .where("wind_varies")
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("series_count"),
            F.sum("performances").alias("performances"),
            F.expr("try_divide(sum(sxy), sum(sxx)) AS slope"),
        )
    )


def compute_home_advantage(valid_df: DataFrame) -> DataFrame:
    """Compute each country's mean home and away scores, using only series that have both."""
    conditions = {
        "home": "nat_full = venue_country",
        "away": "nat_full != venue_country",
    }
    return (
        valid_df.dropna(subset="result_score")
        .where(f"{HAS_KNOWN_COUNTRY} AND venue_country != '{UNKNOWN_COUNTRY}'")
        .groupBy(*SERIES_KEY, "nat_full")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {side}_rows")
                for side, condition in conditions.items()
            ),
            *(
                F.expr(f"avg(if({condition}, result_score, NULL)) AS {side}_score")
                for side, condition in conditions.items()
            ),
        )
        .where("home_rows > 0 AND away_rows > 0")
        .groupBy("nat_full")
        .agg(
            F.count("*").alias("pairings"),
            *(F.sum(name).alias(name) for name in ("home_rows", "away_rows")),
            *(F.avg(name).alias(name) for name in ("home_score", "away_score")),
        )
    )


def estimate_venue_effects(valid_df: DataFrame, num_passes: int = 10) -> DataFrame:
    """Estimate each venue's ``par_score``, the expected score of an average athlete there.

    A score is modelled as a series baseline plus a venue effect. Both are fitted by alternating
    least squares on totals per series and venue, with venue effects initialized to zero.
    """
    agg_exprs = [F.sum("results").alias("results"), F.sum("points").alias("points")]
    totals_df = materialize(
        valid_df.dropna(subset=["venue", "result_score"])
        .groupBy(*SERIES_KEY, "venue")
        .agg(F.count("*").alias("results"), F.sum("result_score").alias("points"))
    )
    venues_df = with_unique_id(totals_df.groupBy("venue").agg(*agg_exprs), "venue_no")
    series_df = with_unique_id(
        totals_df.groupBy(*SERIES_KEY).agg(F.sum("results").alias("in_series")),
        "series_no",
    )
    smoothed_count_sql = f"results + {VENUE_PRIOR_ROWS} AS at_venue"
    venue_counts_df = venues_df.selectExpr("venue", "venue_no", smoothed_count_sql)
    indexed_totals_df = join_summary(totals_df, series_df, SERIES_KEY).drop(*SERIES_KEY)
    edges_df = materialize(
        join_summary(indexed_totals_df, venue_counts_df, ["venue"]).drop("venue")
    )

    def build_residual_edges(
        source_col: str, target_col: str, count_col: str
    ) -> WeightedEdges:
        return WeightedEdges(
            edges_df,
            source_col,
            target_col,
            f"-results / {count_col}",
            f"points / {count_col}",
        )

    venue_to_series = build_residual_edges("venue_no", "series_no", "in_series")
    series_to_venue = build_residual_edges("series_no", "venue_no", "at_venue")
    effects_df = venues_df.selectExpr("venue_no AS node", "0D AS value")
    for pass_number in range(1, num_passes + 1):
        effects_df = series_to_venue.push(venue_to_series.push(effects_df))
        if pass_number % _PASSES_PER_CHECKPOINT == 0:
            effects_df = materialize(effects_df)

    overall_mean = scalar(venues_df, F.expr("sum(points) / sum(results)"))
    return venues_df.join(effects_df.toDF("venue_no", "effect"), "venue_no").select(
        "venue",
        F.expr("results AS performances"),
        F.expr("points / results AS mean_score"),
        (F.col("effect") + overall_mean).alias("par_score"),
    )
