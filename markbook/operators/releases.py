"""Reports on published datasets, from stored files or from a storage listing of past releases."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.labels import (
    COMBINED_DATASET,
    YEARLY_SUFFIX,
    get_basename,
    render_template,
    size_label,
    to_whole_megabytes,
)
from markbook.scaling.ranking import with_neighbours, with_group_rank
from markbook.scaling.scratch import materialize

_YEARLY_PATH = rf"^seasons/([0-9]{{1,9}}){re.escape(YEARLY_SUFFIX)}\z"
_SIZE_CHANGE = """CASE WHEN bytes_after > bytes_before THEN 'grown'
                       WHEN bytes_after < bytes_before THEN 'shrunk' END"""


def is_reported(path: Column) -> Column:
    """Match the CSV files that reports cover: anywhere under ``seasons/`` or directly in ``all-time/``."""
    return path.rlike(r"(?s)^(?:seasons/.*|all-time/[^/]*)\.csv\z")


def inventory(files: DataFrame) -> DataFrame:
    """Sum row counts and file sizes per dataset, and rank the datasets by descending row count."""
    datasets = files.groupBy("path").agg(
        F.sum("row_count").alias("row_count"), F.sum("size_bytes").alias("size_bytes")
    )
    return with_group_rank(
        materialize(datasets), [], -F.col("row_count"), "sort_pos"
    ).select(
        "path",
        get_basename(F.col("path")).alias("file_name"),
        "row_count",
        "sort_pos",
        "size_bytes",
        size_label(F.col("size_bytes")).alias("file_size"),
    )


def labelled_sizes(listing: DataFrame) -> DataFrame:
    """Return human-readable sizes for the dataset files in a storage listing."""
    path, size = F.col("path"), F.col("size_bytes")
    return listing.where(is_reported(path)).select(
        "entry_id",
        "release_id",
        "path",
        get_basename(path).alias("file_name"),
        "size_bytes",
        size_label(size).alias("file_size"),
        to_whole_megabytes(size).alias("whole_mb"),
    )


def _yearly_files(listing: DataFrame) -> DataFrame:
    year = F.regexp_extract("path", _YEARLY_PATH, 1).try_cast("int")
    return listing.where(F.col("path").rlike(_YEARLY_PATH)).withColumn(
        "list_year", year
    )


def combined_dataset_state(listing: DataFrame) -> DataFrame:
    """Classify each release's combined dataset as ``missing``, ``stale`` or ``current``."""
    yearly_summary = (
        _yearly_files(listing)
        .groupBy("release_id")
        .agg(
            F.count("*").alias("yearly_files"),
            F.min("list_year").alias("min_year"),
            F.max("list_year").alias("max_year"),
            F.max("modified_at").alias("newest_year_at"),
        )
        .withColumn("combined_name", render_template(COMBINED_DATASET))
        .withColumn("path", render_template("seasons/{combined_name}"))
    )
    combined_files = (
        listing.where("startswith(path, 'seasons/combined_')")
        .groupBy("release_id", "path")
        .agg(F.max("modified_at").alias("combined_at"))
    )
    return yearly_summary.join(
        combined_files, ["release_id", "path"], "left"
    ).selectExpr(
        "release_id",
        "yearly_files",
        "min_year",
        "max_year",
        "combined_name",
        """CASE WHEN combined_at IS NULL THEN 'missing'
                WHEN combined_at < newest_year_at THEN 'stale'
                ELSE 'current' END AS state""",
    )


def yearly_dataset_changes(listing: DataFrame) -> DataFrame:
    """Compare each release's yearly datasets with those of the previous release, by finish time.

    Lists only grow, so a year that was ``removed`` or has ``shrunk`` indicates a partial fetch.
    The other changes are ``added`` and ``grown``; years with equal or unknown sizes are omitted.
    """
    yearly_sizes = (
        _yearly_files(listing)
        .groupBy("release_id", "list_year")
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    finish_times = listing.groupBy("release_id").agg(
        F.max("modified_at").alias("finished_at")
    )
    releases = with_neighbours(finish_times, [], "finished_at", "release_id")
    unpivot_expr = (
        "stack(2, release_id, true, next_release_id, false) AS (release_id, is_own)"
    )
    change_expr = """CASE WHEN bool_and(is_own) THEN 'added'
                     WHEN NOT bool_or(is_own) THEN 'removed' END AS change"""
    return (
        yearly_sizes.join(releases, "release_id")
        .selectExpr("list_year", "size_bytes", unpivot_expr)
        .dropna(subset="release_id")
        .groupBy("release_id", "list_year")
        .agg(
            F.expr(change_expr),
            F.expr("max(if(is_own, NULL, size_bytes)) AS bytes_before"),
            F.expr("max(if(is_own, size_bytes, NULL)) AS bytes_after"),
        )
        .withColumn("change", F.coalesce("change", F.expr(_SIZE_CHANGE)))
        .dropna(subset="change")
    )
