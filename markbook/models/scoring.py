"""Imputation of missing scores from a scoring curve fitted per discipline.

Scoring tables are quadratic in the mark, with a bonus for headwind and a penalty for excess
tailwind. Spark aggregates the normal equations for all disciplines in one pass; only the
resulting small linear systems are solved in Python, on the executors.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from markbook.scaling.evaluation import filter_computed
from markbook.scaling.joins import join_summary
from markbook.scaling.scratch import materialize
from markbook.schema import DOUBLE

CURVE_KEY = ["sex", "discipline"]
MIN_TRAINING_ROWS = 20

_SPLIT_EXPR = """CASE WHEN result_score IS NULL THEN 'imputed'
                WHEN day(date) IN (5, 10, 15, 20, 25, 30) THEN 'test'
                ELSE 'train' END"""

# Marks more than this many interquartile ranges from the median are treated as data entry errors.
_OUTLIER_LIMIT = 5
# A row whose first-fit residual is this many points gets half weight in the second fit.
_TOLERATED_POINTS = 10

_TERMS = ("1D", "x", "x * x", "headwind", "excess_tailwind")
_PREDICTION = " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(_TERMS))


@F.pandas_udf(ArrayType(DOUBLE))
def _solve(equations: pd.Series) -> pd.Series:
    systems = np.stack(equations).reshape(-1, len(_TERMS), len(_TERMS) + 1)
    solutions = np.linalg.pinv(systems[..., :-1], rcond=1e-10) @ systems[..., -1:]
    return pd.Series(list(solutions[..., 0]))


def _with_terms(df: DataFrame, curves: DataFrame) -> DataFrame:
    scaled_mark = "(mark_numeric - middle_mark) / mark_range"
    return join_summary(df, curves, CURVE_KEY, "left").selectExpr(
        "*",
        f"greatest(-{_OUTLIER_LIMIT}, least({_OUTLIER_LIMIT}, {scaled_mark})) AS x",
        "if(wind BETWEEN -10 AND 0, -wind, 0) AS headwind",
        "if(wind > 2 AND wind <= 10, wind, 0) AS excess_tailwind",
    )


def _fit(train_df: DataFrame, curves: DataFrame, weight_expr: str) -> DataFrame:
    sum_exprs = (
        f"sum(trust * {a} * {b})" for a in _TERMS for b in (*_TERMS, "result_score")
    )
    return (
        _with_terms(train_df, curves)
        .where(f"middle_mark IS NOT NULL AND abs(x) < {_OUTLIER_LIMIT}")
        .withColumn("trust", F.expr(weight_expr))
        .groupBy(*CURVE_KEY, "middle_mark", "mark_range", "baseline_score")
        .agg(F.expr(f"array({', '.join(sum_exprs)}) AS equations"))
        .withColumn("weights", _solve("equations"))
        .drop("equations")
    )


def fit_scoring_curves(train_df: DataFrame) -> DataFrame:
    """Fit a curve for each sex and discipline with enough rows, downweighting outliers."""
    scaling_stats = (
        train_df.groupBy(*CURVE_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx("mark_numeric", [0.25, 0.5, 0.75]).alias("marks"),
            F.percentile_approx("result_score", 0.5).alias("baseline_score"),
        )
        .where(F.col("rows") >= MIN_TRAINING_ROWS)
        .selectExpr(
            *CURVE_KEY,
            "marks[1] AS middle_mark",
            "greatest(marks[2] - marks[0], marks[1] / 100, 1e-9) AS mark_range",
            "baseline_score",
        )
    )
    first_fit = _fit(train_df, scaling_stats, "1D")
    scaled_residual = f"(result_score - ({_PREDICTION})) / {_TOLERATED_POINTS}"
    return _fit(train_df, first_fit, f"1 / (1 + pow({scaled_residual}, 2))")


def impute_scores(cleaned: DataFrame) -> DataFrame:
    """Predict scores for unscored rows and for a holdout set of every fifth day of the month.

    ``baseline_score`` is the median training score, which a useful curve must outperform.
    """
    is_usable = """sex IS NOT NULL AND discipline IS NOT NULL
                AND mark_numeric > 0 AND mark_numeric < double('inf')"""
    output_cols = [
        *CURVE_KEY,
        "competitor",
        "date",
        "mark_numeric",
        "wind",
        "result_score",
    ]
    usable_df = filter_computed(cleaned, F.expr(is_usable))
    df = materialize(usable_df.selectExpr(f"{_SPLIT_EXPR} AS role", *output_cols))
    curves = fit_scoring_curves(df.where("role = 'train'"))
    return _with_terms(df.where("role != 'train'"), curves).selectExpr(
        "role", *output_cols, f"{_PREDICTION} AS predicted_score", "baseline_score"
    )


def imputation_error(imputed: DataFrame) -> DataFrame:
    """Compute median absolute error on the test set for the model and the baseline."""
    return imputed.where("role = 'test' AND predicted_score IS NOT NULL").selectExpr(
        "count(*) AS test_rows",
        "percentile_approx(abs(predicted_score - result_score), 0.5) AS median_error",
        """percentile_approx(abs(double(baseline_score) - result_score), 0.5)
           AS baseline_median_error""",
    )
