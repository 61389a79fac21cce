"""Overall and national records over time.

Performances are aggregated to daily bests before any date-ordered window is applied. This limits
skew: a window partition has at most one row per day, regardless of event or country size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.performances import (
    EVENT_KEY,
    HAS_KNOWN_COUNTRY,
    PERFORMANCE_KEY,
)
from markbook.functions.disciplines import mark_sort_key
from markbook.scaling.joins import null_safe_join, join_summary
from markbook.scaling.scratch import materialize

NATIONAL_EVENT_KEY = ["nat_full", *EVENT_KEY]


def _get_prior_best(partition_cols: list[str]) -> Column:
    prior_days_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min("merit").over(prior_days_window)


def compute_record_progression(valid_df: DataFrame) -> DataFrame:
    """Return the dates on which each event's wind-legal record was set and how long each stood."""
    next_record_date = F.lead("date").over(
        Window.partitionBy(*EVENT_KEY).orderBy("date")
    )
    return (
        valid_df.where("wind_legal")
        .groupBy("date", *EVENT_KEY)
        .agg(
            F.min(F.struct(mark_sort_key().alias("merit"), "competitor")).alias("best")
        )
        .select(*EVENT_KEY, "date", "best.*")
        .withColumn("standing", _get_prior_best(EVENT_KEY))
        .where("standing IS NULL OR merit < standing")
        .select(
            *EVENT_KEY,
            "date",
            F.abs("merit").alias("record_mark"),
            "competitor",
            F.abs("standing").alias("previous_mark"),
            F.datediff(next_record_date, "date").alias("days_stood"),
        )
    )


def compute_record_gaps(valid_df: DataFrame) -> DataFrame:
    """Compare each performance with the overall and national records as of the start of that day.

    A ``record_ratio`` above 1 means the mark is better than the overall record.
    """
    performances_df = materialize(
        valid_df.select(*PERFORMANCE_KEY, "nat_full", "track_field", "wind_legal")
    )
    wind_legal_best = F.min(F.when(F.col("wind_legal"), mark_sort_key())).alias("merit")
    national_daily_df = performances_df.groupBy(*NATIONAL_EVENT_KEY, "date").agg(
        wind_legal_best
    )
    overall_df = (
        national_daily_df.groupBy(*EVENT_KEY, "date")
        .agg(F.min("merit").alias("merit"))
        .select(
            *EVENT_KEY,
            "date",
            F.abs(_get_prior_best(EVENT_KEY)).alias("standing_record"),
        )
    )
    national_record = F.when(
        F.expr(HAS_KNOWN_COUNTRY), F.abs(_get_prior_best(NATIONAL_EVENT_KEY))
    )
    national_df = national_daily_df.withColumn("national_record", national_record).drop(
        "merit"
    )
    records_df = null_safe_join(national_df, overall_df, [*EVENT_KEY, "date"])
    return join_summary(
        performances_df, records_df, [*NATIONAL_EVENT_KEY, "date"]
    ).selectExpr(
        *PERFORMANCE_KEY,
        "nat_full",
        "standing_record",
        "national_record",
        """if(track_field = 'track', standing_record / mark_numeric, mark_numeric / standing_record)
           AS record_ratio""",
    )


def get_national_records(valid_df: DataFrame) -> DataFrame:
    """Return each country's best wind-legal mark per event, with one row per record holder."""
    country_event_window = Window.partitionBy(*NATIONAL_EVENT_KEY)
    return (
        valid_df.where(f"wind_legal AND {HAS_KNOWN_COUNTRY}")
        .withColumn(
            "place", F.rank().over(country_event_window.orderBy(mark_sort_key()))
        )
        .where("place = 1")
        .groupBy(*NATIONAL_EVENT_KEY, "competitor", "dob")
        .agg(
            F.min("mark_numeric").alias("record_mark"),
            F.min("date").alias("record_date"),
        )
        .withColumn("holders", F.count("*").over(country_event_window))
    )
