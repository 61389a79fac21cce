"""Run all pipeline stages incrementally on a persistent page store, one delivery at a time.

Each page is tagged with the number of the delivery that first contained it, and a delivery is
committed once its log is written. An interrupted run can therefore identify its pages and resume,
and each run processes only the lists and years that received new pages.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.disciplines import BUILT_IN_ALIASES
from markbook.operators import extraction
from markbook.plans import runs
from markbook.plans.archive import move_superseded
from markbook.plans.cleaning import clean_lists
from markbook.plans.warehouse import Warehouse, save
from markbook.scaling.joins import null_safe_join, prepare_join_side, join_summary
from markbook.scaling.partitioning import repartition_small_scan
from markbook.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    staged,
    staging_area,
)
from markbook.schema import BIGINT, INT, LIST_KEY, RESULT_PAGES, build_schema
from markbook.scope import ALL_TIME, Scope, list_section
from markbook.sources.tables import read_parquet_folder

_YEAR_KEY = ["mode", "list_year"]
_COUNT_COLUMNS = [
    "new_pages",
    "repeated_pages",
    "stored_pages",
    "archived_pages",
    "raw_lists",
    "raw_rows",
]
RUN_LOG = build_schema(
    ["delivery", *_YEAR_KEY, *_COUNT_COLUMNS, "dataset_rows"],
    delivery=INT,
    **dict.fromkeys([*_COUNT_COLUMNS, "dataset_rows"], BIGINT),
)


def first_unfinished_delivery(warehouse: Warehouse) -> int:
    """Return the number of the first delivery whose run has not finished."""
    log_dir = warehouse.state / "page_runs"
    latest = max(
        (int(name.removeprefix("delivery=")) for name in log_dir.names("delivery=")),
        default=1,
    )
    return latest + (log_dir / f"delivery={latest}" / "_SUCCESS").exists()


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read each delivery's input counts and post-run storage totals, by mode and list year."""
    return read_parquet_folder(warehouse.state / "page_runs", RUN_LOG).select(
        *RUN_LOG.names
    )


def all_pages(warehouse: Warehouse) -> DataFrame:
    """Return the union of the page store and its archive."""
    return warehouse.pages.read().union(warehouse.page_archive.read())


def select_new_pages(pages: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the pages that are not in ``existing``, deduplicated on ``page_id``.

    IDs are compared without the HTML, which is aggregated only for duplicate IDs.
    """
    id_counts = (
        pages.groupBy("page_id")
        .count()
        .join(existing.select("page_id"), "page_id", "left_anti")
    )
    id_counts, (duplicate_count,) = materialize_with_metrics(
        id_counts, "count_if(count > 1)"
    )

    def filter_pages(condition: str) -> DataFrame:
        ids = prepare_join_side(id_counts.where(condition).select("page_id"))
        return null_safe_join(pages, ids, ["page_id"], "left_semi")

    unique = filter_pages("count = 1")
    return (
        unique.union(filter_pages("count > 1").dropDuplicates(["page_id"]))
        if duplicate_count
        else unique
    )


def add_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Insert the pages whose ``page_id`` is in neither the page store nor its archive."""
    warehouse.pages.recover()
    warehouse.page_archive.recover()
    new_pages = select_new_pages(
        pages.select(*RESULT_PAGES.names), all_pages(warehouse)
    )
    with staging_area(warehouse.spark) as stage:
        warehouse.pages.add(
            stage(
                new_pages.withColumn(
                    "delivery", F.lit(first_unfinished_delivery(warehouse))
                )
            )
        )


def _refresh_raw_lists(
    warehouse: Warehouse, pages: DataFrame, delivery: int
) -> DataFrame:
    """Update the raw lists for these pages and return their latest valid attempts."""
    parsed = extraction.parse_and_materialize(pages, staged, "delivery")
    attempts = materialize(extraction.evaluate_attempts(parsed))
    save(extraction.incomplete_lists(attempts), warehouse.reports / "incomplete_lists")
    changed = materialize(
        extraction.changed_lists(parsed, attempts, F.col("delivery") == delivery)
    )
    rows = extraction.attempt_rows(parsed.drop("delivery"), changed)
    warehouse.raw.append(rows, withdrawn=changed.where("fetched_at IS NULL"))
    return extraction.latest_valid_attempts(attempts)


def _delivery_counts(
    warehouse: Warehouse, delivered_pages: DataFrame, delivery: int
) -> DataFrame:
    def select_counts(df: DataFrame, **exprs: str) -> DataFrame:
        return df.selectExpr(
            *_YEAR_KEY,
            *(f"bigint({exprs.get(name, 0)}) AS {name}" for name in _COUNT_COLUMNS),
        )

    is_new = f"delivery <=> {delivery}"
    new_pages = all_pages(warehouse).where(is_new)
    list_counts = warehouse.raw.read().groupBy(*LIST_KEY).count()
    partial_counts = [
        select_counts(warehouse.pages.read(), stored_pages="1", new_pages=is_new),
        select_counts(
            warehouse.page_archive.read(), archived_pages="1", new_pages=is_new
        ),
        select_counts(delivered_pages, repeated_pages="1"),
        select_counts(
            new_pages.join(delivered_pages, "page_id", "left_semi"), repeated_pages="-1"
        ),
        select_counts(list_counts, raw_lists="1", raw_rows="count"),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    totals = reduce(DataFrame.union, partial_counts).groupBy(*_YEAR_KEY).agg(*sum_exprs)
    # There is a single all-time dataset, so ignore list_year for all-time lists.
    dataset_year = F.when(F.col("mode") != ALL_TIME, F.col("list_year"))
    dataset_counts = runs.read_published(warehouse).groupBy(*_YEAR_KEY).count()
    dataset_counts = dataset_counts.toDF("mode", "dataset_year", "dataset_rows")
    totals = totals.withColumn("dataset_year", dataset_year)
    joined = null_safe_join(totals, dataset_counts, ["mode", "dataset_year"], "left")
    return joined.drop("dataset_year").fillna(0, ["dataset_rows"])


def ingest_delivery(
    warehouse: Warehouse,
    pages: DataFrame,
    countries: DataFrame,
    aliases: Mapping[str, str] = BUILT_IN_ALIASES,
) -> DataFrame:
    """Add fetched pages to the store, then extract, clean, publish and archive from the store.

    The resulting datasets match a full refresh over all stored pages. Previously delivered pages
    are ignored. Returns the run log (see `read_run_log`), including this delivery's entry.
    """
    add_pages(warehouse, pages)
    delivery = first_unfinished_delivery(warehouse)
    new_pages = all_pages(warehouse).where(F.col("delivery") == delivery)
    list_keys = materialize(new_pages.select(*LIST_KEY).distinct())
    if sections := frozenset(
        row[0] for row in list_keys.select(list_section()).distinct().collect()
    ):
        scope = Scope(sections=sections)
        stored_pages = warehouse.pages.read(scope)
        affected_pages = join_summary(
            repartition_small_scan(stored_pages), list_keys, LIST_KEY, "left_semi"
        )
        latest_valid = _refresh_raw_lists(warehouse, affected_pages, delivery)
        clean_lists(warehouse, warehouse.raw.read(scope), countries, scope, aliases)
        runs.publish_stored(warehouse, scope)
        move_superseded(warehouse, stored_pages, latest_valid)
    save(
        _delivery_counts(warehouse, pages, delivery),
        warehouse.state / f"page_runs/delivery={delivery}",
    )
    return read_run_log(warehouse)
