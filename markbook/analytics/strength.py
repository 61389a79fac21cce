"""Per-event PageRank, where strength flows from each athlete to those who beat them.

Pairwise edges are never built. Each athlete sends their per-loss contribution to a (race, place)
node, and a cumulative sum over the race's places (at most 10,000) gives each place the total
contribution of all worse places.

Events are independent. An event within the row limit is shuffled once to a single task that runs
all iterations on arrays; larger events run each iteration as distributed joins.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.performances import ATHLETE_EVENT_KEY, EVENT_KEY
from markbook.analytics.rivalry import RACE_KEY, get_race_entries
from markbook.functions.race_rank import rate_event
from markbook.scaling.graph import WeightedEdges
from markbook.scaling.joins import join_summary
from markbook.scaling.partitioning import shuffle_partition_count
from markbook.scaling.scratch import materialize, with_unique_id, staged
from markbook.settings import EVENT_ROWS

DAMPING = 0.85
_ITERATIONS_PER_CHECKPOINT = 2
_RATING_COLUMNS = [*EVENT_KEY, "competitor", "dob", "wins", "losses", "strength"]


def _get_contested_entries(entries_df: DataFrame) -> DataFrame:
    """Add race IDs and counts of rivals ``ahead`` and ``behind``, dropping entries with neither."""
    race_window = Window.partitionBy(*RACE_KEY)
    cumulative_count = F.sum("count").over(race_window.orderBy("place"))
    places_df = with_unique_id(
        entries_df.groupBy(*RACE_KEY, "place").count(), "slot_no"
    ).select(
        *RACE_KEY,
        "place",
        F.min("slot_no").over(race_window).alias("race_no"),
        (cumulative_count - F.col("count")).alias("ahead"),
        (F.sum("count").over(race_window) - cumulative_count).alias("behind"),
    )
    contested_df = join_summary(
        entries_df, places_df.where("ahead + behind > 0"), [*RACE_KEY, "place"]
    )
    return materialize(contested_df.drop("venue", "date", "heat"))


def _build_race_edges(entries_df: DataFrame, athletes_df: DataFrame) -> DataFrame:
    """Build the weighted edges between athletes and (race, place) nodes.

    Unbeaten athletes are dangling nodes; a virtual race per event spreads their strength evenly.
    """
    virtual_races_df = athletes_df.groupBy(*EVENT_KEY).agg(
        F.expr("1 / count(*) AS even_share"), F.expr("-1 - min(athlete_no) AS race_no")
    )
    race_edges_df = join_summary(entries_df, athletes_df, ATHLETE_EVENT_KEY).selectExpr(
        "athlete_no",
        "struct(race_no, place) AS pays_at",
        "if(ahead > 0, 1 / losses, 0) AS pays",
        "struct(race_no, place) AS takes_at",
        "1D AS takes",
        "0D AS even_share",
    )
    virtual_edges_df = join_summary(
        athletes_df, virtual_races_df, EVENT_KEY
    ).selectExpr(
        "athlete_no",
        "struct(race_no, int(losses = 0) AS place) AS pays_at",
        "double(losses = 0) AS pays",
        "struct(race_no, 0 AS place) AS takes_at",
        "even_share AS takes",
        "even_share",
    )
    return materialize(race_edges_df.unionByName(virtual_edges_df))


def _rate_with_joins(entries_df: DataFrame, iterations: int) -> DataFrame:
    entries_df = _get_contested_entries(entries_df)
    win_loss_aggs = [F.sum("behind").alias("wins"), F.sum("ahead").alias("losses")]
    athletes_df = with_unique_id(
        entries_df.groupBy(*ATHLETE_EVENT_KEY).agg(*win_loss_aggs), "athlete_no"
    )
    edges_df = _build_race_edges(entries_df, athletes_df)
    athlete_to_place = WeightedEdges(edges_df, "athlete_no", "pays_at", weight="pays")
    place_to_athlete = WeightedEdges(
        edges_df,
        "takes_at",
        "athlete_no",
        f"{DAMPING} * takes",
        f"(1 - {DAMPING}) * even_share",
    )

    worst_first_window = Window.partitionBy("node.race_no").orderBy(
        F.desc("node.place")
    )
    worse_places_sum = F.sum("value").over(
        worst_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    incoming_strength = F.coalesce(worse_places_sum, F.lit(0.0))
    virtual_edges_df = edges_df.where("even_share > 0")
    strengths_df = virtual_edges_df.selectExpr(
        "athlete_no AS node", "even_share AS value"
    )
    for iteration in range(1, iterations + 1):
        strengths_df = place_to_athlete.push(
            athlete_to_place.push(strengths_df).withColumn("value", incoming_strength)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            strengths_df = materialize(strengths_df)
    ratings_df = athletes_df.join(
        strengths_df.toDF("athlete_no", "strength"), "athlete_no"
    )
    return ratings_df.select(*_RATING_COLUMNS)


def _rate_in_tasks(
    entries_df: DataFrame, events_df: DataFrame, iterations: int
) -> DataFrame:
    def rate_group(event_entries: pa.Table) -> pa.Table:
        return rate_event(event_entries, iterations, DAMPING)

    output_schema = "event_no long, competitor string, dob date, wins long, losses long, strength double"
    ratings_df = (
        join_summary(entries_df, events_df, EVENT_KEY)
        .drop(*EVENT_KEY)
        .repartition(
            shuffle_partition_count(entries_df.sparkSession, per_core=4), "event_no"
        )
        .groupBy("event_no")
        .applyInArrow(rate_group, output_schema)
    )
    return join_summary(ratings_df, events_df, ["event_no"]).select(*_RATING_COLUMNS)


def compute_athlete_strength(valid_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every athlete with a win or a loss. Strengths sum to 1 per event."""
    entries_df = staged(get_race_entries(valid_df))
    events_df = with_unique_id(entries_df.groupBy(*EVENT_KEY).count(), "event_no")
    fits_in_task = F.col("count") <= EVENT_ROWS.of(valid_df.sparkSession)
    ratings_df = _rate_in_tasks(
        entries_df, events_df.where(fits_in_task).drop("count"), iterations
    )
    large_events_df = events_df.where(~fits_in_task).select(*EVENT_KEY)
    if large_events_df.isEmpty():
        return ratings_df
    return ratings_df.union(
        _rate_with_joins(
            join_summary(entries_df, large_events_df, EVENT_KEY), iterations
        )
    )
