"""Prediction of each athlete's risk of dropping out of the result lists."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.performances import ATHLETE_KEY
from markbook.models.seasons import AGE_FEATURES, season_histories, with_features
from markbook.scaling.joins import join_summary
from markbook.scaling.ranking import value_positions
from markbook.scaling.scratch import materialize

_FEATURES = (
    *AGE_FEATURES,
    "ln(performances)",
    "double(performances = 1)",
    "ln(1 + earlier_performances)",
    "ln(1 + earlier_seasons)",
    "least(years_away, 5) * int(earlier_seasons > 0)",
    "best",
    "double(best IS NULL)",
)


def dropout_risks(valid: DataFrame, season: int, half_life: float = 1.5) -> DataFrame:
    """Predict the probability that each athlete active in ``season`` has no result in the next.

    Fits a logistic regression on all seasons up to ``season``. Lists get longer over the years and
    retain more athletes, so sample weights decay with a half-life of ``half_life`` seasons.
    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    df = materialize(
        season_histories(valid, ATHLETE_KEY).where(F.col("season") <= season)
    )
    df = with_features(df, _FEATURES)
    train_df = df.where(F.col("season") < season)
    current_df = df.where(F.col("season") == season)
    num_retained, num_dropouts = train_df.selectExpr(
        "count_if(returns)", "count_if(NOT returns)"
    ).first()
    if num_retained and num_dropouts:
        weight_expr = (
            f"greatest(pow(0.5, ({season - 1} - season) / {half_life}), 1e-6) AS weight"
        )
        labeled_df = train_df.selectExpr(
            "features", "double(NOT returns) AS label", weight_expr
        )
        estimator = LogisticRegression(
            regParam=0.001, maxIter=25, tol=1e-4, weightCol="weight"
        )
        model = estimator.fit(labeled_df)
        current_df = model.transform(current_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        current_df = current_df.withColumn(
            "risk", F.lit((num_dropouts + 1) / (num_retained + num_dropouts + 2))
        )
    return current_df.selectExpr(
        *ATHLETE_KEY, "performances", "NOT returns AS dropped_out", "risk"
    )


def evaluate_dropout_risks(risks: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC from the rank sum of the dropouts, plus calibration metrics."""
    num_dropouts = "double(count_if(dropped_out))"
    rank_sum = "sum(if(dropped_out, ahead + (tied + 1) / 2, 0))"
    return join_summary(risks, value_positions(risks, [], "risk"), ["risk"]).selectExpr(
        "count(*) AS athletes",
        f"""try_divide({rank_sum} - {num_dropouts} * ({num_dropouts} + 1) / 2,
                       {num_dropouts} * (count(*) - {num_dropouts})) AS area_under_curve""",
        "avg(risk) AS mean_risk",
        "avg(double(dropped_out)) AS dropout_rate",
    )
