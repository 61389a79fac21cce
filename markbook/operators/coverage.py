"""Determine which lists are expected, which are due to be fetched, and which seasons are finished.

All results are derived from requests, the catalog and evaluated attempts, as of a given date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.labels import list_folder
from markbook.scaling.joins import null_safe_join
from markbook.schema import CATALOG_KEY, LIST_KEY, ORIGIN_COLUMNS
from markbook.scope import ALL_TIME, BOTH, MODES, SEASONS

SOURCE_SEASON_KEY = ["source_id", "list_year"]


def filter_fetched_as_of(pages: DataFrame, as_of: date) -> DataFrame:
    """Return the rows fetched on or before the ``as_of`` date."""
    return pages.where(F.col("fetched_at").cast("date") <= as_of)


def is_fetched_out_of_season() -> Column:
    """Check that a season list was fetched outside its calendar year; only then can it be final."""
    return F.expr("year(fetched_at) != list_year")


def unknown_mode_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that produce no target because their mode is invalid."""
    return requests.where(~F.col("mode").isin(*MODES)).distinct()


def requested_targets(requests: DataFrame) -> DataFrame:
    """Count the distinct ``requests`` for each requested source, mode and year.

    A null mode defaults to both modes, and a null season year defaults to the year of the request.
    """
    year_expr = f"if(mode = '{SEASONS}', coalesce(list_year, year(requested_at)), NULL)"
    return (
        requests.withColumnRenamed("mode", "asked")
        .withColumn("mode", F.explode(F.lit([SEASONS, ALL_TIME])))
        .where(f"coalesce(asked, '{BOTH}') IN (mode, '{BOTH}')")
        .withColumn("list_year", F.expr(year_expr))
        .groupBy(*ORIGIN_COLUMNS)
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def expand_targets_to_lists(targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expand each target into one row per list in the catalog.

    The catalog comes from one document, so it fits in one array that each task explodes locally.
    """
    catalog_entries = catalog.agg(F.collect_list(F.struct(*CATALOG_KEY))).scalar()
    return targets.withColumn("offered", catalog_entries).select(
        *targets.columns, F.inline("offered")
    )


def expected_lists(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the lists that should exist, each with its folder and request count."""
    lists = expand_targets_to_lists(requested_targets(requests), catalog)
    return lists.select(*LIST_KEY, list_folder().alias("folder"), "requests")


def due_lists(expected: DataFrame, attempts: DataFrame, as_of: date) -> DataFrame:
    """Return the expected lists that are due to be fetched, with the ``reason``.

    The current season is always due, and an all-time list is fresh only on the day it was fetched.
    """
    is_season = F.expr(f"mode = '{SEASONS}'")
    is_fresh = F.when(is_season, is_fetched_out_of_season()).otherwise(
        F.col("fetched_at").cast("date") == as_of
    )
    fetch_summary = (
        filter_fetched_as_of(attempts, as_of)
        .groupBy(*LIST_KEY)
        .agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.bool_or("complete").alias("complete"),
            F.bool_or(F.col("complete") & is_fresh).alias("fresh"),
        )
    )
    reason = (
        F.when(is_season & (F.col("list_year") == as_of.year), "current_year")
        .when(F.expr("last_fetched_at IS NULL"), "never_fetched")
        .when(F.expr("NOT complete"), "incomplete")
        .when(F.expr("NOT fresh"), "stale")
    )
    return (
        null_safe_join(expected, fetch_summary, LIST_KEY, "left")
        .select(*LIST_KEY, reason.alias("reason"), "last_fetched_at")
        .dropna(subset="reason")
    )


def open_seasons(requests: DataFrame, finished: DataFrame, as_of: date) -> DataFrame:
    """Return the requested seasons that are not ``finished``. The current year is always open.

    A finished year with a null ``source_id`` applies to all sources.
    """
    closed_seasons = finished.where(F.col("list_year") != as_of.year)
    return (
        requested_targets(requests)
        .where(f"mode = '{SEASONS}'")
        .join(closed_seasons.where("source_id IS NULL"), "list_year", "left_anti")
        .join(closed_seasons, SOURCE_SEASON_KEY, "left_anti")
        .select(
            *SOURCE_SEASON_KEY,
            (F.col("list_year") == as_of.year).alias("is_current"),
            "requests",
        )
    )


def season_progress(attempts: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Count the catalog lists that are final for each attempted source and season."""
    season_attempts = filter_fetched_as_of(attempts, as_of).where(
        f"mode = '{SEASONS}' AND list_year IS NOT NULL"
    )
    lists = season_attempts.groupBy(*LIST_KEY).agg(
        F.bool_or(F.col("complete") & is_fetched_out_of_season()).alias("final")
    )
    return (
        lists.join(catalog.withColumn("offered", F.lit(True)), CATALOG_KEY, "left")
        .groupBy(*SOURCE_SEASON_KEY)
        .agg(
            F.lit(catalog.count()).cast("bigint").alias("expected"),
            F.expr("count_if(final AND offered) AS done"),
        )
        .withColumn(
            "completed", F.expr(f"done = expected AND list_year != {as_of.year}")
        )
    )


def resolve_queued_lists(queued_lists: DataFrame, attempts: DataFrame) -> DataFrame:
    """Resolve queued lists from their earliest complete attempt, so finished work is never redone.

    ``status`` is ``written`` if that attempt has rows, ``empty`` if it has none and ``pending``
    if no attempt is complete. ``tries`` counts attempts up to and including the first complete one.
    """
    first_complete = (
        attempts.where("complete")
        .groupBy(*LIST_KEY)
        .agg(
            F.min("fetched_at").alias("settled_at"),
            F.min_by("end_page", "fetched_at").alias("end_page"),
            F.min_by("usable_rows", "fetched_at").alias("row_count"),
        )
    )
    attempt_summary = (
        null_safe_join(
            attempts.select(*LIST_KEY, "fetched_at"), first_complete, LIST_KEY, "left"
        )
        .groupBy(*first_complete.columns)
        .agg(
            F.expr("count_if(settled_at IS NULL OR fetched_at <= settled_at) AS tries")
        )
    )
    return null_safe_join(
        queued_lists.select(*LIST_KEY), attempt_summary, LIST_KEY, "left"
    ).selectExpr(
        *LIST_KEY,
        """CASE WHEN row_count > 0 THEN 'written'
                WHEN row_count = 0 THEN 'empty'
                ELSE 'pending' END AS status""",
        "settled_at",
        "coalesce(tries, 0) AS tries",
        "coalesce(row_count, 0) AS row_count",
        "end_page",
    )
