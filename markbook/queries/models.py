"""Queries that fit and apply a model. Evaluation metrics are written under ``reports``."""

from pyspark.sql import DataFrame, SparkSession

from markbook.models import clusters, dropout, forecast, scoring
from markbook.plans.warehouse import Warehouse, save
from markbook.queries.inputs import DEFAULT_AS_OF, Inputs
from markbook.scaling.scratch import materialize

# The latest season followed by a completed season, so predictions can be checked against actuals.
DEFAULT_SEASON = DEFAULT_AS_OF.year - 2


def impute_result_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scoring curve per discipline and predict the missing and held-out scores."""
    imputed = scoring.impute_scores(Inputs(spark, data_dir).cleaned(countries=False))
    report_folder = Warehouse(spark, output_dir).reports / "imputation_error"
    save(scoring.imputation_error(imputed), report_folder)
    return imputed.drop("baseline_score")


def forecast_season_best(
    spark: SparkSession,
    data_dir: str,
    season: int = DEFAULT_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each athlete's best score in the next season from their age and history."""
    valid_df = Inputs(spark, data_dir).valid(countries=False)
    forecasts = forecast.forecast_season_bests(valid_df, season)
    report_folder = Warehouse(spark, output_dir).reports / "forecast_error"
    save(forecast.forecast_error(forecasts), report_folder)
    return forecasts


def predict_dropout(
    spark: SparkSession,
    data_dir: str,
    season: int = DEFAULT_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each active athlete's risk of dropping out of the lists in the next season."""
    valid_df = Inputs(spark, data_dir).valid(countries=False)
    risks = materialize(dropout.dropout_risks(valid_df, season))
    save(
        dropout.evaluate_dropout_risks(risks),
        Warehouse(spark, output_dir).reports / "dropout_quality",
    )
    return risks


def career_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five career types by entry age, peak age, peak score and length."""
    return clusters.career_clusters(Inputs(spark, data_dir).valid(countries=False))
