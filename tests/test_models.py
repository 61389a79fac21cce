"""Tests for held-out model accuracy on the sample tables and behaviour on small synthetic inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from markbook.models import clusters, dropout, forecast, scoring
from markbook.queries import models
from markbook.queries.inputs import Inputs
from markbook.queries.sql import build_statement
from markbook.scaling.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    connect_duckdb,
    collect_sorted_rows,
    make_valid_df,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def ask(sample_dir):
    connection = connect_duckdb(sample_dir)
    connection.execute(f"CREATE TABLE valid AS {build_statement('valid_performances')}")
    return lambda sql: connection.sql(sql).fetchall()


def read_report(spark, folder, name: str):
    return spark.read.parquet(str(folder / "reports" / name)).first()


def test_score_imputation_outperforms_median_baseline(spark, sample_dir, tmp_path):
    imputed_df = models.impute_result_score(spark, sample_dir, output_dir=str(tmp_path))
    test_df = (
        imputed_df.where("role = 'test'")
        .select("predicted_score", "result_score")
        .dropna()
    )
    absolute_errors = [
        abs(predicted - actual) for predicted, actual in test_df.collect()
    ]
    report = read_report(spark, tmp_path, "imputation_error")
    assert report.test_rows == len(absolute_errors) > 10_000
    assert np.median(absolute_errors) < 1 < report.baseline_median_error / 20


def test_scoring_curve_ignores_outliers_and_held_out_scores(spark):
    def make_result(mark: float, **overrides) -> dict:
        return {
            "mark": f"{mark:.2f}",
            "result_score": f"{24 * (17 - mark) ** 2:.0f}",
        } | overrides

    training_rows = [make_result(10 + step / 20) for step in range(30)]
    # Synthetic typos: a missing decimal point and a missing digit.
    outliers = [
        make_result(10.5) | {"mark": "1050"},
        make_result(10.5, result_score="101"),
    ]
    rows_to_predict = [
        make_result(10.52, result_score=None),
        make_result(10.52, result_score="1", date="05 MAY 2024"),
        make_result(10.52, result_score=None, sex="female"),
    ]
    imputed_df = scoring.impute_scores(
        make_cleaned_df(*training_rows, *outliers, *rows_to_predict)
    )
    expected_score = pytest.approx(24 * (17 - 10.52) ** 2, abs=2)
    assert collect_sorted_rows(imputed_df, "sex", "role", "predicted_score") == [
        ("female", "imputed", None),
        ("male", "imputed", expected_score),
        ("male", "test", expected_score),
    ]


def test_forecast_outperforms_last_score_baseline(spark, sample_dir, ask, tmp_path):
    forecasts_df = models.forecast_season_best(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    expected = ask("""SELECT competitor, dob, sex, type, normalized_discipline,
                  max(result_score) FILTER (season = 2024) AS last_score,
                  max(result_score) FILTER (season = 2025)
           FROM valid GROUP BY ALL HAVING last_score IS NOT NULL""")
    assert_same_rows(forecasts_df.drop("predicted_score"), expected)
    assert np.isfinite(collect_sorted_rows(forecasts_df, "predicted_score")).all()
    report = read_report(spark, tmp_path, "forecast_error")
    assert report.mean_error < 0.95 * report.baseline_mean_error


def test_dropout_risk_meets_auc_and_calibration_thresholds(
    spark, sample_dir, ask, tmp_path
):
    risks_df = models.predict_dropout(spark, sample_dir, output_dir=str(tmp_path))
    expected = ask(
        """SELECT competitor, dob, sex, count(*) FILTER (season = 2024) AS performances,
                  NOT bool_or(season = 2025)
           FROM valid GROUP BY ALL HAVING performances > 0"""
    )
    assert_same_rows(risks_df.drop("risk"), expected)
    risk, dropped_out = np.array(collect_sorted_rows(risks_df, "risk", "dropped_out")).T
    auc = (
        np.sign(risk[dropped_out == 1, None] - risk[dropped_out == 0]).mean() + 1
    ) / 2
    assert read_report(
        spark, tmp_path, "dropout_quality"
    ).area_under_curve == pytest.approx(auc)
    assert auc > 0.65
    assert risk.mean() == pytest.approx(dropped_out.mean(), abs=0.05)


def test_later_seasons_do_not_leak_into_predictions(spark, data_root):
    valid_df = materialize(
        Inputs(spark, str(data_root / "sf0.01")).valid(countries=False)
    )
    past_df = valid_df.where(F.col("season") <= 2024)
    for model in (forecast.forecast_season_bests, dropout.dropout_risks):
        with_future, without_future = (
            [row[-1] for row in collect_sorted_rows(model(df, 2024))]
            for df in (valid_df, past_df)
        )
        assert len(set(without_future)) > 100
        assert with_future == pytest.approx(without_future, abs=1e-4)


def test_career_clusters_have_low_within_cluster_variance(spark, sample_dir, ask):
    careers = models.career_clusters(spark, sample_dir).collect()
    expected = ask("""SELECT competitor, dob, sex, min(age_at_event),
                  first(age_at_event ORDER BY result_score DESC, age_at_event),
                  max(result_score), count(DISTINCT season) AS seasons
           FROM valid WHERE result_score IS NOT NULL AND age_at_event BETWEEN 10 AND 100
           GROUP BY ALL HAVING seasons >= 3""")
    assert_same_rows((row[:-1] for row in careers), expected)
    features = np.array([row[3:7] for row in careers])
    labels = np.array([row[7] for row in careers])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_cluster = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (points**2).sum()


def test_forecast_learns_from_small_historical_sample(spark):
    def make_result(athlete_id: int, year: int, score: int) -> dict:
        return {
            "competitor": f"A{athlete_id}",
            "date": f"01 JUN {year}",
            "result_score": str(score),
        }

    # Each athlete's score regresses halfway towards 1000 points.
    history = [make_result(i, 1990, 700 + 10 * i) for i in range(60)]
    history += [make_result(i, 1991, 850 + 5 * i) for i in range(60)]
    rows = [*history, make_result(98, 2024, 800), make_result(99, 2024, 1200)]
    forecasts_df = forecast.forecast_season_bests(
        make_valid_df(*(r | {"dob": None} for r in rows)), 2024
    )
    assert collect_sorted_values(forecasts_df, "predicted_score") == pytest.approx(
        [900, 1100], abs=1
    )


def test_dropout_model_learns_from_small_historical_sample(spark):
    def make_result(athlete_id: int, year: int) -> dict:
        score = "1100" if athlete_id % 2 else "700"
        return {
            "competitor": f"A{athlete_id}",
            "date": f"01 JUN {year}",
            "result_score": score,
        }

    rows = [make_result(i, 2010) for i in range(6)] + [
        make_result(98, 2024),
        make_result(99, 2024),
    ]
    rows += [make_result(i, year) for i in (1, 3, 5) for year in range(2011, 2025)]
    risks_df = dropout.dropout_risks(
        make_valid_df(*(row | {"dob": None} for row in rows)), 2024
    )
    risk_by_competitor = dict(collect_sorted_rows(risks_df, "competitor", "risk"))
    assert risk_by_competitor["A98"] > 0.5 > risk_by_competitor["A99"]


def test_models_handle_empty_or_constant_training_data(spark):
    single_result_df = make_valid_df({})
    assert collect_sorted_values(
        forecast.forecast_season_bests(single_result_df, 2024), "predicted_score"
    ) == [1200]
    assert collect_sorted_values(
        dropout.dropout_risks(single_result_df, 2024), "risk"
    ) == [0.5]
    constant_score_df = make_valid_df(
        *({"date": f"01 JUN {year}"} for year in (2022, 2023, 2024)), {"dob": None}
    )
    assert (
        collect_sorted_values(
            forecast.forecast_season_bests(constant_score_df, 2024), "predicted_score"
        )
        == [1200] * 2
    )
    assert (
        collect_sorted_values(dropout.dropout_risks(constant_score_df, 2024), "risk")
        == [0.25] * 2
    )
    assert collect_sorted_rows(
        clusters.career_clusters(constant_score_df), "seasons", "cluster_id"
    ) == [(3, 0)]
