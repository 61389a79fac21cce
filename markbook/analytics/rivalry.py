"""Reconstruct races from finishing positions and compute head-to-head records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.performances import EVENT_KEY, PERFORMANCE_KEY
from markbook.scaling.joins import find_matching_pairs
from markbook.scaling.partitioning import partition_count_for_rows
from markbook.scaling.scratch import materialize

RACE_KEY = ["venue", "date", "heat", *EVENT_KEY]

# A place of up to four digits followed by an optional heat suffix, e.g. "2sf1".
_POSITION_PATTERN = r"^([0-9]{1,4})((?:[a-z]+[0-9]*)?)\z"


def get_race_entries(valid_df: DataFrame) -> DataFrame:
    """Return each athlete's best ``place`` in each race."""
    return (
        valid_df.select(*PERFORMANCE_KEY)
        .where(F.isnotnull("venue") & F.col("position").rlike(_POSITION_PATTERN))
        .withColumn("heat", F.regexp_extract("position", _POSITION_PATTERN, 2))
        .groupBy(*RACE_KEY, "competitor", "dob")
        .agg(
            F.min(F.regexp_extract("position", _POSITION_PATTERN, 1).cast("int")).alias(
                "place"
            )
        )
    )


def head_to_head(valid_df: DataFrame) -> DataFrame:
    """Compute each athlete's win-loss record against every rival they have beaten in an event.

    The output is inherently pairwise. Each pair is generated once per race, both directions are
    aggregated together, and large races are spread across tasks to limit skew. The pair count is
    estimated up front to scale the number of partitions and keep their size bounded.
    """
    pair_condition = F.expr("a_place != b_place AND a_athlete < b_athlete")
    entries_df = materialize(get_race_entries(valid_df)).select(
        *RACE_KEY, "place", F.struct("competitor", "dob").alias("athlete")
    )
    race_sizes_df = entries_df.groupBy(F.xxhash64(*RACE_KEY)).count()
    (estimated_pairs,) = race_sizes_df.selectExpr(
        "nvl(sum(count / 2 * (count + 1)), 0)"
    ).first()
    num_partitions = partition_count_for_rows(valid_df.sparkSession, estimated_pairs)
    pair_key = [*EVENT_KEY, "a_athlete", "b_athlete"]
    return (
        find_matching_pairs(entries_df, RACE_KEY, pair_condition, num_partitions)
        .repartition(num_partitions, *pair_key)
        .groupBy(*pair_key)
        .agg(
            F.expr("count_if(a_place < b_place) AS a_wins"),
            F.expr("count_if(b_place < a_place) AS b_wins"),
            F.expr("max(if(a_place < b_place, date, NULL)) AS a_last"),
            F.expr("max(if(b_place < a_place, date, NULL)) AS b_last"),
        )
        .selectExpr(
            *EVENT_KEY,
            """stack(2, a_athlete, b_athlete, a_wins, b_wins, a_last,
                        b_athlete, a_athlete, b_wins, a_wins, b_last)
               AS (winner, loser, wins, losses, last_win)""",
        )
        .where("wins > 0")
        .selectExpr(
            *EVENT_KEY,
            "winner.competitor",
            "winner.dob",
            "loser.competitor AS rival",
            "loser.dob AS rival_dob",
            "wins",
            "losses",
            "last_win",
        )
    )
