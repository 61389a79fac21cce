"""Relative age effect: whether athletes born early in the year outperform their age group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Mean number of days per calendar quarter, accounting for leap years.
QUARTER_DAYS = {1: 90.25, 2: 91, 3: 92, 4: 92}

_AGE_GROUP_KEY = ["sex", "type", "age"]


def compute_relative_age_effect(valid_df: DataFrame) -> DataFrame:
    """Count athletes by birth quarter for each sex, event type and age.

    Age is the season minus the birth year, as in junior competition. ``representation`` is a
    quarter's share of athletes divided by its share of the year, so 1 means no effect.
    ``mean_best_score`` is the mean of each athlete's best score, ignoring athletes with no score.
    """
    quarter_structs = (
        F.struct(
            F.lit(quarter).alias("birth_quarter"),
            F.lit(days / sum(QUARTER_DAYS.values())).alias("year_share"),
            F.expr(f"count_if(quarter(dob) = {quarter}) AS athletes"),
            F.expr(
                f"avg(if(quarter(dob) = {quarter}, best_score, NULL)) AS mean_best_score"
            ),
        )
        for quarter, days in QUARTER_DAYS.items()
    )
    return (
        valid_df.withColumn("age", F.expr("season - year(dob)"))
        .groupBy(*_AGE_GROUP_KEY, "competitor", "dob")
        .agg(F.max("result_score").alias("best_score"))
        .groupBy(*_AGE_GROUP_KEY)
        .agg(
            F.count("dob").alias("all_athletes"),
            F.array(*quarter_structs).alias("quarters"),
        )
        .where("all_athletes > 0")
        .select("*", F.inline("quarters"))
        .selectExpr(
            *_AGE_GROUP_KEY,
            "birth_quarter",
            "athletes",
            "athletes / all_athletes AS share",
            "athletes / all_athletes / year_share AS representation",
            "mean_best_score",
        )
    )
