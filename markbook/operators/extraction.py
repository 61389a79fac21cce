"""Extract raw rows from stored pages: parse the HTML, then evaluate and select fetch attempts.

The HTML is dropped as soon as it is parsed. Attempts are evaluated by aggregating a few metrics per
page, so long or frequently fetched lists do not cause data skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from markbook.functions.html_table import replace_html_with_rows
from markbook.scaling.joins import null_safe_join, join_summary
from markbook.scaling.scratch import Stage, materialize, staged
from markbook.schema import ATTEMPT_KEY, LIST_KEY, RAW_PERFORMANCES, TEXT
from markbook.session import small_arrow_batches

# Cell index of each raw column in a table row. Cell 7 holds a flag and is skipped.
CELL_INDEX_BY_COLUMN = {
    "rank": 0,
    "mark": 1,
    "wind": 2,
    "competitor": 3,
    "dob": 4,
    "nationality": 5,
    "position": 6,
    "venue": 8,
    "date": 9,
    "result_score": 10,
}
# Rows with fewer cells are headings or notes.
MIN_CELLS = 11


def with_table_rows(pages: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Select ``passthrough_columns`` and parse cell text into ``table_rows``; failed pages have none."""
    html_pages = pages.selectExpr(*passthrough_columns, "if(ok, html, NULL) AS html")
    table_rows_field = StructField("table_rows", ArrayType(ArrayType(TEXT)))
    schema = StructType([*html_pages.schema.fields[:-1], table_rows_field])
    return html_pages.mapInArrow(replace_html_with_rows, schema)


def table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per table row of each successfully fetched page, including short rows."""
    return (
        with_table_rows(pages.where("ok"), ["page_id"])
        .selectExpr("page_id", "posexplode(table_rows) AS (place, cells)")
        .selectExpr(
            "page_id", "place + 1 AS row_no", "size(cells) AS cell_count", "cells"
        )
    )


def parse_pages(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Replace the HTML with ``results`` (rows of at least ``MIN_CELLS`` cells) and ``usable_rows``.

    ``ends_list`` flags a fetched page with no table rows; a page of only short rows is not flagged.
    ``extra_columns`` are passed through to the output.
    """
    passthrough_columns = [*ATTEMPT_KEY, "page", "ok", "stored_at", *extra_columns]
    return (
        with_table_rows(pages, passthrough_columns)
        .selectExpr(
            *passthrough_columns,
            "ok AND page >= 1 AND size(table_rows) = 0 AS ends_list",
            f"filter(table_rows, cells -> size(cells) >= {MIN_CELLS}) AS results",
        )
        .withColumn("usable_rows", F.size("results"))
    )


def parse_and_materialize(
    pages: DataFrame, materialize_fn: Stage, *extra_columns: str
) -> DataFrame:
    """Run `parse_pages` eagerly via ``materialize_fn``. Small Arrow batches limit Python memory use."""
    with small_arrow_batches(pages.sparkSession):
        return materialize_fn(parse_pages(pages, *extra_columns))


def page_summaries(pages: DataFrame) -> DataFrame:
    """Parse and materialize pages without the ``results`` column."""
    return parse_and_materialize(
        pages, lambda parsed: materialize(parsed.drop("results"))
    )


def _with_end_page(parsed: DataFrame) -> DataFrame:
    end_pages = (
        parsed.where("ends_list")
        .groupBy(*ATTEMPT_KEY)
        .agg(F.min("page").alias("end_page"))
    )
    return join_summary(parsed.drop("results"), end_pages, ATTEMPT_KEY, "left")


def evaluate_attempts(parsed: DataFrame) -> DataFrame:
    """Aggregate parsed pages into one row per attempt. The input should be stored or checkpointed.

    An attempt is ``complete`` if every page up to its first empty one, ``end_page``, was fetched.
    Only complete attempts have ``usable_rows`` and ``ready_at``, the latest ``stored_at`` of those
    pages. ``broken`` is true if a page before the end page failed.
    """
    # Aggregate by page number first so that a duplicate page cannot mask a missing one.
    page_stats = (
        _with_end_page(parsed)
        .groupBy(*ATTEMPT_KEY, "end_page", "page")
        .agg(
            F.count("*").alias("copies"),
            F.expr("count_if(NOT ok) AS failures"),
            F.sum("usable_rows").alias("usable_rows"),
            F.max("stored_at").alias("stored_at"),
        )
        .withColumn("needed", F.expr("page BETWEEN 1 AND coalesce(end_page, page)"))
    )
    return (
        page_stats.groupBy(*ATTEMPT_KEY, "end_page")
        .agg(
            F.sum("copies").alias("pages_stored"),
            F.sum("failures").alias("pages_failed"),
            F.expr("count_if(needed AND failures < copies) <=> end_page AS complete"),
            F.expr(
                "sum(if(needed AND page < end_page, usable_rows, 0)) AS usable_rows"
            ),
            F.expr(
                "bool_or(needed AND failures > 0 AND NOT page <=> end_page) AS broken"
            ),
            F.expr("max(if(needed, stored_at, NULL)) AS ready_at"),
        )
        .selectExpr(
            *ATTEMPT_KEY,
            "pages_stored",
            "pages_failed",
            "end_page",
            "complete",
            "if(complete, usable_rows, 0) AS usable_rows",
            "broken",
            "if(complete, ready_at, NULL) AS ready_at",
        )
    )


def parse_attempts(pages: DataFrame) -> DataFrame:
    """Parse pages and evaluate their attempts, for callers that do not need the result rows."""
    return evaluate_attempts(page_summaries(pages))


def latest_valid_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest complete, non-empty attempt for each list."""
    return (
        attempts.where("usable_rows > 0")
        .groupBy(*LIST_KEY)
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max_by("end_page", "fetched_at").alias("end_page"),
            F.max_by("usable_rows", "fetched_at").alias("usable_rows"),
        )
    )


def changed_lists(parsed: DataFrame, attempts: DataFrame, is_new: Column) -> DataFrame:
    """Return the lists whose rows may have changed because of new pages.

    Each has the ``fetched_at`` and ``end_page`` of its latest valid attempt, or nulls if none remains.
    New pages never make an attempt incomplete, but can empty it by moving its end page earlier. So
    only complete attempts that have rows on some page and are not superseded can cause a change.
    """
    is_affected = (F.bool_or(is_new) & F.expr("bool_or(usable_rows > 0)")).alias(
        "is_touched"
    )
    attempt_flags = parsed.groupBy(*ATTEMPT_KEY).agg(is_affected)
    return (
        null_safe_join(attempts.where("complete"), attempt_flags, ATTEMPT_KEY)
        .groupBy(*LIST_KEY)
        .agg(
            F.expr("max(if(usable_rows > 0, fetched_at, NULL)) AS in_force_since"),
            F.expr(
                "max_by(end_page, if(usable_rows > 0, fetched_at, NULL)) AS end_page"
            ),
            F.expr("max(if(is_touched, fetched_at, NULL)) AS touched_at"),
        )
        .where("touched_at >= coalesce(in_force_since, touched_at)")
        .selectExpr(*LIST_KEY, "in_force_since AS fetched_at", "end_page")
    )


def snapshot_overview(attempts: DataFrame) -> DataFrame:
    """Return each list's latest valid attempt, with counts of total and newer attempts."""
    latest_valid = latest_valid_attempts(attempts)
    attempt_times = attempts.selectExpr(*LIST_KEY, "fetched_at AS tried_at")
    return (
        join_summary(attempt_times, latest_valid, LIST_KEY)
        .groupBy(*ATTEMPT_KEY, "usable_rows")
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(tried_at > fetched_at) AS newer_attempts"),
        )
    )


def incomplete_lists(attempts: DataFrame) -> DataFrame:
    """Return the lists that were attempted but never fetched in full."""
    return (
        attempts.groupBy(*LIST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.bool_or("complete").alias("complete"),
        )
        .where("NOT complete")
        .drop("complete")
    )


def attempt_rows(parsed: DataFrame, selected_attempts: DataFrame) -> DataFrame:
    """Return the raw rows of ``selected_attempts``, each with all columns of its attempt."""
    pages = parsed.where("page >= 1 AND usable_rows > 0").select(
        *ATTEMPT_KEY, "page", "results"
    )
    cell_exprs = (
        f"cells[{index}] AS {name}" for name, index in CELL_INDEX_BY_COLUMN.items()
    )
    return (
        join_summary(pages, selected_attempts, ATTEMPT_KEY)
        .where("page < end_page")
        .withColumn("cells", F.explode("results"))
        .selectExpr(*selected_attempts.columns, *cell_exprs)
    )


class Fetches(NamedTuple):
    """Parsed pages and their evaluated attempts."""

    pages: DataFrame
    attempts: DataFrame


def read_fetches(pages: DataFrame) -> Fetches:
    """Parse stored pages and evaluate their attempts, materializing both to avoid recomputation."""
    parsed = parse_and_materialize(pages, staged)
    return Fetches(parsed, materialize(evaluate_attempts(parsed)))


def current_rows(fetches: Fetches) -> DataFrame:
    """Return the raw rows of each list's latest valid attempt."""
    rows = attempt_rows(fetches.pages, latest_valid_attempts(fetches.attempts))
    return rows.select(*RAW_PERFORMANCES.names)


def first_missing_pages(fetches: Fetches) -> DataFrame:
    """Return the first missing ``page`` of each list whose latest attempt is incomplete.

    ``failed`` is true if fetching the page failed, and false if the page was never stored.
    """
    incomplete_attempts = (
        fetches.attempts.groupBy(*LIST_KEY)
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max_by("complete", "fetched_at").alias("complete"),
        )
        .where("NOT complete")
    )
    # The first missing page is either page 1 or directly follows a stored page.
    candidates_expr = (
        "stack(3, page, ok, try_add(page, 1), NULL, 1, NULL) AS (page, ok)"
    )
    return (
        join_summary(fetches.pages, incomplete_attempts, ATTEMPT_KEY, "left_semi")
        .selectExpr(*ATTEMPT_KEY, candidates_expr)
        .where("page >= 1")
        .groupBy(*ATTEMPT_KEY, "page")
        .agg(F.bool_or("ok").alias("ok"))
        .where("ok IS NOT TRUE")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.min("page").alias("page"),
            F.expr("min_by(ok IS NOT NULL, page) AS failed"),
        )
    )


def extract(pages: DataFrame) -> DataFrame:
    """Extract raw rows from stored pages."""
    return current_rows(read_fetches(pages))
