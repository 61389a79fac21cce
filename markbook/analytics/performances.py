"""Valid, deduplicated individual performances: the base table for rankings, analyses and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.dates import compute_age
from markbook.functions.disciplines import RELAYS
from markbook.operators.cleaning import UNKNOWN_COUNTRY
from markbook.scaling.evaluation import filter_computed
from markbook.scaling.joins import join_summary
from markbook.scaling.ranking import value_at, value_positions

# The source lists have no athlete ID. Null birth dates compare as equal in these composite keys.
ATHLETE_KEY = ["competitor", "dob", "sex"]
EVENT_KEY = ["sex", "type", "normalized_discipline"]
ATHLETE_EVENT_KEY = ["competitor", "dob", *EVENT_KEY]
PERFORMANCE_KEY = [*ATHLETE_EVENT_KEY, "date", "venue", "position", "mark_numeric"]

IS_WIND_LEGAL = "wind IS NULL OR wind <= 2.0"
HAS_KNOWN_COUNTRY = f"nat_full != '{UNKNOWN_COUNTRY}'"

# A mark this far from its event's median is a data entry error, such as a missing decimal point.
IS_OUTLIER = "mark_numeric < median_mark / 2 OR mark_numeric > median_mark * 2"

_IS_RANKABLE = """
    track_field != 'unknown' AND mark_numeric > 0 AND mark_numeric < double('inf')
    AND competitor IS NOT NULL AND sex IS NOT NULL
    AND normalized_discipline IS NOT NULL AND date IS NOT NULL
"""


def filter_rankable_rows(cleaned_df: DataFrame) -> DataFrame:
    """Keep rows with a valid mark and a known competitor, sex, discipline and date."""
    return filter_computed(cleaned_df, F.expr(_IS_RANKABLE))


def valid_performances(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate rankable individual results across lists and sources, counting their ``listings``."""
    known_country_sql = f"min(if({HAS_KNOWN_COUNTRY}, nat_full, NULL))"
    return (
        filter_rankable_rows(cleaned_df.where(f"type != '{RELAYS}'"))
        .groupBy(*PERFORMANCE_KEY, "track_field")
        .agg(
            F.max("wind").alias("wind"),
            F.max("result_score").alias("result_score"),
            F.expr(f"coalesce({known_country_sql}, '{UNKNOWN_COUNTRY}') AS nat_full"),
            F.any_value("venue_country").alias("venue_country"),
            F.count("*").alias("listings"),
        )
        .select(
            *PERFORMANCE_KEY,
            "track_field",
            "wind",
            F.expr(IS_WIND_LEGAL).alias("wind_legal"),
            "result_score",
            "nat_full",
            "venue_country",
            compute_age(F.col("date"), F.col("dob")).alias("age_at_event"),
            F.year("date").alias("season"),
            "listings",
        )
    )


def with_median_mark(valid_df: DataFrame) -> DataFrame:
    """Add each event's exact lower median as ``median_mark``. ``valid_df`` is scanned twice."""
    median_expr = value_at("mark_numeric", "ceil(total / 2)").alias("median_mark")
    medians_df = (
        value_positions(valid_df, EVENT_KEY, "mark_numeric")
        .groupBy(*EVENT_KEY)
        .agg(median_expr)
    )
    return join_summary(valid_df, medians_df, EVENT_KEY)
