"""K-means clustering of athlete careers."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.careers import filter_scored_with_valid_age
from markbook.analytics.performances import ATHLETE_KEY
from markbook.models.seasons import with_features
from markbook.scaling.scratch import materialize

CAREER_FEATURES = ["debut_age", "peak_age", "peak_score", "seasons"]
MIN_SEASONS = 3


def career_features(valid: DataFrame) -> DataFrame:
    """Compute debut age, peak age, peak score and length for careers of at least three seasons."""
    return (
        filter_scored_with_valid_age(valid)
        .groupBy(*ATHLETE_KEY)
        .agg(
            F.min("age_at_event").alias("debut_age"),
            F.expr(
                "-max(struct(result_score, -age_at_event AS youth)).youth AS peak_age"
            ),
            F.max("result_score").alias("peak_score"),
            F.count_distinct("season").alias("seasons"),
        )
        .where(F.col("seasons") >= MIN_SEASONS)
    )


def career_clusters(
    valid: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster careers with k-means on features standardized to zero mean and unit variance."""
    careers = materialize(career_features(valid))
    feature_stats = careers.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}))" for c in CAREER_FEATURES)
    ).first()
    scaled_exprs = [
        f"({feature} - ({mean}D)) / {stddev}D"
        for feature, (mean, stddev) in zip(CAREER_FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_exprs:
        return careers.withColumn("cluster_id", F.lit(0))
    features_df = with_features(careers, scaled_exprs)
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_id"
    )
    model = k_means.fit(features_df)
    return model.transform(features_df).drop("features")
