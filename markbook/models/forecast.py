"""Forecasts of each athlete's best score in the next season."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.performances import ATHLETE_EVENT_KEY
from markbook.models.seasons import AGE_FEATURES, season_histories, with_features
from markbook.scaling.scratch import materialize

# A season best far above the season average or earlier bests tends to regress to the mean.
_FEATURES = (
    *AGE_FEATURES,
    "best",
    "best - mean",
    "double(best) - previous_best",
    "double(best) - earlier_best",
    "double(earlier_seasons = 0)",
    "ln(performances)",
    "ln(1 + earlier_performances / greatest(earlier_seasons, 1))",
)


def forecast_season_bests(valid: DataFrame, season: int) -> DataFrame:
    """Forecast next season's best score for each athlete and event with a score in ``season``.

    Fits a linear regression to the season-over-season change, using all seasons up to
    ``season``. Falls back to the last score if no athlete has competed in consecutive seasons.
    """
    histories = season_histories(valid.dropna(subset="result_score"), ATHLETE_EVENT_KEY)
    df = materialize(histories.where(F.col("season") <= season))
    df = with_features(df, _FEATURES)
    train_df = df.where(f"season < {season} AND returns")
    current_df = df.where(F.col("season") == season)
    if train_df.isEmpty():
        current_df = current_df.withColumn("prediction", F.lit(0.0))
    else:
        labeled_df = train_df.selectExpr(
            "features", "double(next_best) - best AS label"
        )
        current_df = (
            LinearRegression(solver="normal", regParam=0.01)
            .fit(labeled_df)
            .transform(current_df)
        )
    return current_df.selectExpr(
        *ATHLETE_EVENT_KEY,
        "best AS last_score",
        "next_best AS actual_score",
        "best + prediction AS predicted_score",
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute mean absolute error on known outcomes for the model and a last-score baseline."""
    return forecasts.selectExpr(
        "count(actual_score) AS test_rows",
        "avg(abs(predicted_score - actual_score)) AS mean_error",
        "avg(abs(double(last_score) - actual_score)) AS baseline_mean_error",
    )
