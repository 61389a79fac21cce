"""Athlete peer analysis: improvement outliers, comparable athletes and event conversions."""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.performances import ATHLETE_KEY, ATHLETE_EVENT_KEY, EVENT_KEY
from markbook.functions.disciplines import mark_sort_key
from markbook.scaling.joins import null_safe_join, join_summary, find_matching_pairs
from markbook.scaling.ranking import quantile, value_positions
from markbook.scaling.scratch import materialize, materialize_with_metrics

# A gain is an outlier if it is more than this many interquartile ranges above the upper quartile.
IQR_MULTIPLIER = 1.5

_TRAJECTORY_COLUMNS = ["first_score", "second_score", "score"]
_COHORT_KEY = [*EVENT_KEY, "age"]
_RADIUS_GROWTH_FACTOR = 4


def _get_season_scores(valid_df: DataFrame) -> DataFrame:
    """Return the best wind-legal ``score`` per athlete, event and season where ``age`` is known."""
    return (
        valid_df.where("wind_legal AND dob IS NOT NULL AND result_score IS NOT NULL")
        .groupBy(*ATHLETE_EVENT_KEY, "season")
        .agg(F.max("result_score").alias("score"))
        .withColumn("age", F.col("season") - F.year("dob"))
    )


def find_unusual_improvements(valid_df: DataFrame) -> DataFrame:
    """Return year-over-year score gains that are outliers for their sex, event type and age.

    Only consecutive seasons are compared. A gain must be positive and strictly exceed ``gain_limit``.
    """
    career_window = Window.partitionBy(*ATHLETE_EVENT_KEY).orderBy("season")
    is_consecutive = F.lag("season").over(career_window) == F.col("season") - 1
    previous_score = F.when(is_consecutive, F.lag("score").over(career_window)).alias(
        "previous_score"
    )
    gains_df = materialize(
        _get_season_scores(valid_df)
        .select(*ATHLETE_EVENT_KEY, "season", "age", previous_score, "score")
        .dropna(subset="previous_score")
        .withColumn("gain", F.expr("bigint(score) - previous_score"))
    )
    peer_key = ["sex", "type", "age"]
    q1 = quantile("gain", 0.25)
    q3 = quantile("gain", 0.75)
    thresholds_df = (
        value_positions(gains_df, peer_key, "gain")
        .groupBy(*peer_key)
        .agg(
            F.max("total").alias("peers"),
            (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("gain_limit"),
        )
    )
    return join_summary(gains_df.where("gain > 0"), thresholds_df, peer_key).where(
        "gain > gain_limit"
    )


def compute_event_conversions(valid_df: DataFrame) -> DataFrame:
    """Compute the athlete overlap and mark conversion factor for each ordered pair of events.

    ``doubles`` counts athlete-seasons with a season best in both events, and ``share`` divides it
    by the first event's number of season bests. ``factor`` is the exact median ratio of the other
    event's mark to the first event's.
    """
    season_bests_df = materialize(
        valid_df.where("wind_legal")
        .groupBy(*ATHLETE_EVENT_KEY, "season")
        .agg(F.abs(F.min(mark_sort_key())).alias("mark"))
    )
    is_different_event = F.expr(
        "a_type != b_type OR a_normalized_discipline != b_normalized_discipline"
    )
    pairs_df = materialize(
        find_matching_pairs(
            season_bests_df, [*ATHLETE_KEY, "season"], is_different_event
        ).selectExpr(
            *ATHLETE_KEY,
            "a_type AS type",
            "a_normalized_discipline AS normalized_discipline",
            "b_type AS other_type",
            "b_normalized_discipline AS other_discipline",
            "b_mark / a_mark AS ratio",
        )
    )
    pair_key = [*EVENT_KEY, "other_type", "other_discipline"]
    factors_df = (
        value_positions(pairs_df, pair_key, "ratio")
        .groupBy(*pair_key)
        .agg(F.max("total").alias("doubles"), quantile("ratio", 0.5).alias("factor"))
    )
    athlete_count = F.count_distinct(F.struct("competitor", "dob")).alias("athletes")
    pair_stats_df = null_safe_join(
        factors_df, pairs_df.groupBy(*pair_key).agg(athlete_count), pair_key
    )
    return null_safe_join(
        pair_stats_df, season_bests_df.groupBy(*EVENT_KEY).count(), EVENT_KEY
    ).selectExpr(*pair_key, "doubles", "athletes", "doubles / count AS share", "factor")


def _build_trajectories(valid_df: DataFrame) -> DataFrame:
    """Return each span of three consecutive seasons per athlete and event, keyed by the last."""
    career_window = Window.partitionBy(*ATHLETE_EVENT_KEY).orderBy("season")
    later_seasons_window = career_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        _get_season_scores(valid_df)
        .withColumns(
            {
                "first_season": F.lag("season", 2).over(career_window),
                "first_score": F.lag("score", 2).over(career_window),
                "second_score": F.lag("score").over(career_window),
                "later_best": F.max("score").over(later_seasons_window),
            }
        )
        .where("first_season = season - 2")
        .withColumn("latest", F.lead("season").over(career_window).isNull())
    )


def _build_knn_queries(trajectories_df: DataFrame, k: int) -> DataFrame:
    """Build a k-NN query for each latest trajectory that has earlier ones in its cohort.

    ``wanted`` is the number of neighbors to find and ``radius`` is the initial search radius.
    """
    cohort_window = Window.partitionBy(*_COHORT_KEY).orderBy("season")
    earlier_count = F.sum("count").over(cohort_window) - F.col("count")
    neighbor_counts_df = (
        trajectories_df.groupBy(*_COHORT_KEY, "season")
        .count()
        .select(
            *_COHORT_KEY, "season", F.least(earlier_count, F.lit(k)).alias("wanted")
        )
        .where("wanted > 0")
    )
    # Denser cohorts get a smaller radius, keeping the candidates per query roughly constant.
    spacing = sum(map(F.stddev_pop, _TRAJECTORY_COLUMNS)) / F.cbrt(F.count("*"))
    radii_df = trajectories_df.groupBy(*_COHORT_KEY).agg(
        (F.floor(spacing / 2) + 1.0).alias("radius")
    )
    search_params_df = null_safe_join(neighbor_counts_df, radii_df, _COHORT_KEY)
    return join_summary(
        trajectories_df.where("latest"), search_params_df, [*_COHORT_KEY, "season"]
    ).select(
        *ATHLETE_EVENT_KEY, "age", "season", *_TRAJECTORY_COLUMNS, "wanted", "radius"
    )


def _select_candidates(trajectories_df: DataFrame, k: int) -> DataFrame:
    """Select k-NN candidates. Only the earliest ``k`` of any identical trajectories are needed."""
    duplicate_window = Window.partitionBy(*_COHORT_KEY, *_TRAJECTORY_COLUMNS).orderBy(
        "season", "competitor", "dob"
    )
    return (
        trajectories_df.withColumn("copy", F.row_number().over(duplicate_window))
        .where(F.col("copy") <= k)
        .selectExpr(
            *_COHORT_KEY,
            "competitor AS match_name",
            *(
                f"{name} AS match_{name}"
                for name in ("dob", "season", *_TRAJECTORY_COLUMNS)
            ),
            "later_best",
        )
    )


def _get_grid_cell(prefix: str, offsets: tuple[int, ...]) -> Column:
    """Return a trajectory's grid cell (two radii wide) after shifting it by ``offsets`` radii."""
    coordinates = (
        f"floor(({prefix}{name} + {offset} * radius) / (2 * radius))"
        for name, offset in zip(_TRAJECTORY_COLUMNS, offsets)
    )
    return F.expr(f"array({', '.join(coordinates)})")


def _find_neighbors_within_radius(
    queries_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Return the nearest neighbors of each query that has enough candidates within its radius."""
    search_bounds_df = queries_df.groupBy(*_COHORT_KEY, "radius").agg(
        F.max("season").alias("last_season")
    )
    indexed_candidates_df = (
        join_summary(candidates_df, search_bounds_df, _COHORT_KEY)
        .where("match_season < last_season")
        .withColumn("cell", _get_grid_cell("match_", (0, 0, 0)))
        .drop("radius", "last_season")
    )
    search_cells = F.array(
        *(
            _get_grid_cell("", offsets)
            for offsets in product((-1, 1), repeat=len(_TRAJECTORY_COLUMNS))
        )
    )
    squared_distance = " + ".join(
        f"pow(double({name}) - match_{name}, 2)" for name in _TRAJECTORY_COLUMNS
    )
    query_window = Window.partitionBy(*ATHLETE_EVENT_KEY)
    distance_rank = F.row_number().over(
        query_window.orderBy("distance", "match_name", "match_dob")
    )
    return (
        queries_df.withColumn("cell", F.explode(search_cells))
        .join(indexed_candidates_df, [*_COHORT_KEY, "cell"])
        .withColumn("distance", F.expr(f"sqrt({squared_distance})"))
        .where("match_season < season AND distance <= radius")
        .withColumn("place", distance_rank)
        .where(F.col("place") <= k)
        .withColumn("found", F.count("*").over(query_window))
        .where("found = wanted")
        .select(
            *ATHLETE_EVENT_KEY,
            "season",
            "match_name",
            "match_dob",
            "distance",
            "later_best",
        )
    )


def find_comparable_athletes(valid_df: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbors by score of each athlete's latest three consecutive seasons.

    Candidates were the same age in the same event in an earlier year; ``later_best`` is their best
    subsequent score. The search is exact but avoids all-pairs comparison within a cohort: it probes
    the eight grid cells around a trajectory and grows the radius only if it finds too few neighbors.
    """
    trajectories_df = materialize(_build_trajectories(valid_df))
    candidates_df = materialize(_select_candidates(trajectories_df, k))
    queries_df = materialize(_build_knn_queries(trajectories_df, k))
    neighbor_dfs = []
    while True:
        neighbor_dfs.append(
            materialize(_find_neighbors_within_radius(queries_df, candidates_df, k))
        )
        unmatched_df = null_safe_join(
            queries_df,
            neighbor_dfs[-1].select(*ATHLETE_EVENT_KEY),
            ATHLETE_EVENT_KEY,
            "left_anti",
        )
        expanded_queries_df = unmatched_df.withColumn(
            "radius", F.col("radius") * _RADIUS_GROWTH_FACTOR
        )
        queries_df, (remaining_count,) = materialize_with_metrics(
            expanded_queries_df, "count(*)"
        )
        if not remaining_count:
            return reduce(DataFrame.union, neighbor_dfs)
