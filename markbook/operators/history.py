"""Track changes to lists between consecutive fetches.

Comparisons ignore rank, which shifts whenever a result is added. Each result observed in an attempt
gets a validity period that lasts until the list's next attempt, so contiguous periods mean no change.
These are detected by aggregation, so the window function only processes actual changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.extraction import Fetches, attempt_rows
from markbook.scaling.joins import null_safe_join, join_summary
from markbook.scaling.ranking import with_neighbours
from markbook.scaling.scratch import materialize
from markbook.schema import (
    ATTEMPT_KEY,
    LIST_KEY,
    RESULT_COLUMNS,
    TIMESTAMP,
    build_schema,
)

LISTED_RESULT_KEY = [*LIST_KEY, *RESULT_COLUMNS]

_PERIOD_COLUMNS = [*LISTED_RESULT_KEY, "valid_from", "valid_to"]

# Each row is either a validity period or a processed-attempt marker (list key and fetched_at only).
# Keeping both in one table lets a single write update them together.
LISTING_HISTORY = build_schema(
    [*_PERIOD_COLUMNS, "fetched_at"], valid_from=TIMESTAMP, valid_to=TIMESTAMP
)

# Spark sorts by a prefix of the first column, so put the most selective column first.
_COMPETITOR_FIRST_KEY = [
    "competitor",
    *(name for name in LISTED_RESULT_KEY if name != "competitor"),
]


def _nonempty_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.where("usable_rows > 0").select(*ATTEMPT_KEY, "end_page")


def _with_adjacent_attempt_times(attempts: DataFrame) -> DataFrame:
    """Add the fetch times of the previous and next attempts for the same list."""
    return materialize(
        with_neighbours(attempts, LIST_KEY, time="fetched_at", key="fetched_at")
    )


def _observed_periods(rows: DataFrame) -> DataFrame:
    """Convert the rows of sequenced attempts into validity periods that end at the next attempt."""
    return rows.select(*LISTED_RESULT_KEY, "fetched_at", "next_fetched_at").toDF(
        *_PERIOD_COLUMNS
    )


def _period_boundaries(periods: DataFrame) -> DataFrame:
    """Return each period boundary (``moment``) and whether the result is listed after and before it."""
    boundaries_expr = "stack(2, valid_from, true, valid_to, false) AS (moment, begins)"
    return (
        periods.selectExpr(*_COMPETITOR_FIRST_KEY, boundaries_expr)
        .dropna(subset="moment")
        .groupBy(*_COMPETITOR_FIRST_KEY, "moment")
        .agg(
            F.bool_or("begins").alias("shown"),
            F.expr("bool_or(NOT begins) AS was_shown"),
        )
    )


def changes_between_attempts(fetches: Fetches) -> DataFrame:
    """Count the results that each attempt added, removed and kept relative to the previous one."""
    timeline = _with_adjacent_attempt_times(_nonempty_attempts(fetches.attempts))
    change_counts = (
        _period_boundaries(_observed_periods(attempt_rows(fetches.pages, timeline)))
        .groupBy(*LIST_KEY, F.expr("moment AS fetched_at"))
        .agg(
            F.expr("count_if(NOT was_shown) AS added"),
            F.expr("count_if(NOT shown) AS removed"),
            F.expr("count_if(shown AND was_shown) AS kept"),
        )
    )
    return null_safe_join(
        timeline.select(*ATTEMPT_KEY, "previous_fetched_at"), change_counts, ATTEMPT_KEY
    )


def select_periods(history: DataFrame) -> DataFrame:
    """Select the validity periods from a history table."""
    return history.where("fetched_at IS NULL").select(*_PERIOD_COLUMNS)


def extend_history(history: DataFrame, fetches: Fetches) -> DataFrame:
    """Return the full updated history of each list that has unprocessed attempts.

    Stored periods are truncated at a list's first new attempt. Later attempts are reconstructed from
    the stored periods and replayed with the new ones, so the result is independent of merge order.
    """
    processed = history.where("fetched_at IS NOT NULL").select(*ATTEMPT_KEY)
    new_attempts = materialize(
        null_safe_join(
            _nonempty_attempts(fetches.attempts), processed, ATTEMPT_KEY, "left_anti"
        )
    )
    cutoffs = new_attempts.groupBy(*LIST_KEY).agg(F.min("fetched_at").alias("cut"))
    affected_history = materialize(join_summary(history, cutoffs, LIST_KEY))
    later_attempts = affected_history.where("fetched_at > cut").select(*ATTEMPT_KEY)
    timeline = _with_adjacent_attempt_times(
        new_attempts.unionByName(later_attempts, allowMissingColumns=True)
    )

    truncated = affected_history.where("valid_from < cut").withColumn(
        "valid_to", F.least("valid_to", "cut")
    )
    valid_after_cutoff = select_periods(
        affected_history.where("valid_to IS NULL OR valid_to > cut")
    )
    replayed = join_summary(
        valid_after_cutoff, timeline.where("end_page IS NULL"), LIST_KEY
    ).where("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    new_rows = attempt_rows(fetches.pages, timeline.where("end_page IS NOT NULL"))
    next_change = F.lead("moment").over(
        Window.partitionBy(*_COMPETITOR_FIRST_KEY).orderBy("moment")
    )
    periods = (
        _period_boundaries(
            select_periods(truncated)
            .union(_observed_periods(replayed))
            .union(_observed_periods(new_rows))
        )
        .where("shown != was_shown")
        .withColumns({"valid_from": F.col("moment"), "valid_to": next_change})
        .where("shown")
    )
    attempt_markers = affected_history.where("fetched_at < cut").select(*ATTEMPT_KEY)
    attempt_markers = attempt_markers.union(timeline.select(*ATTEMPT_KEY))
    return periods.unionByName(attempt_markers, allowMissingColumns=True).select(
        *LISTING_HISTORY.names
    )
