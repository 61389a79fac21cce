"""Point-in-time athlete features as of the end of each season, for next-season models."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.audits import PLAUSIBLE_AGE

# The age effect is piecewise linear between these knots and constant outside them.
_AGE_KNOTS = (14, 18, 21, 24, 28, 32, 45)
AGE_FEATURES = (
    "double(age IS NULL)",
    *(
        f"if(age IS NULL, 0, greatest(0, least(age, {high}) - {low}))"
        for low, high in zip(_AGE_KNOTS, _AGE_KNOTS[1:])
    ),
)


def season_histories(valid: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate to one row per ``key_cols`` and season, with current and prior-season statistics.

    Only ``returns`` and ``next_best`` use data from the following season; they are labels
    and must never be used as features.
    """
    career_window = Window.partitionBy(*key_cols).orderBy("season")
    prior_window = career_window.rowsBetween(Window.unboundedPreceding, -1)
    active_next_season = (
        F.lead("season").over(career_window).eqNullSafe(F.col("season") + 1)
    )
    midyear_age = "datediff(make_date(season, 7, 1), dob) / 365.25D"
    return (
        valid.groupBy(*key_cols, "season")
        .agg(
            F.count("*").alias("performances"),
            F.max("result_score").alias("best"),
            F.avg("result_score").alias("mean"),
            F.expr(f"max(if({PLAUSIBLE_AGE}, {midyear_age}, NULL)) AS age"),
        )
        .withColumns(
            {
                "earlier_seasons": F.count("*").over(prior_window),
                "earlier_performances": F.coalesce(
                    F.sum("performances").over(prior_window), F.lit(0)
                ),
                "earlier_best": F.max("best").over(prior_window),
                "previous_best": F.lag("best").over(career_window),
                "years_away": F.col("season") - F.lag("season").over(career_window) - 1,
                "returns": active_next_season,
                "next_best": F.when(
                    active_next_season, F.lead("best").over(career_window)
                ),
            }
        )
    )


def with_features(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Assemble a ``features`` vector column from SQL expressions, replacing nulls with 0."""
    feature_cols = [f"_feature_{i}" for i in range(len(expressions))]
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}"
        for expr, name in zip(expressions, feature_cols)
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(df.selectExpr("*", *feature_exprs)).drop(*feature_cols)
