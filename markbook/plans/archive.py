"""Archive superseded fetch attempts to keep the page store small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.extraction import latest_valid_attempts, parse_attempts
from markbook.plans.warehouse import Warehouse
from markbook.scaling.joins import prepare_join_side, join_summary
from markbook.scaling.scratch import materialize, materialize_with_metrics, staging_area
from markbook.schema import ATTEMPT_KEY, LIST_KEY
from markbook.sources.tables import empty_dataframe


def _with_latest_valid_fetch_time(
    pages: DataFrame, latest_valid: DataFrame
) -> DataFrame:
    fetch_times = latest_valid.selectExpr(*LIST_KEY, "fetched_at AS in_force_since")
    return join_summary(pages, fetch_times, LIST_KEY, "left")


def move_superseded(
    warehouse: Warehouse, pages: DataFrame, latest_valid: DataFrame
) -> None:
    """Archive the stored ``pages`` that are older than their list's latest valid attempt.

    Pages are archived once per ``page_id`` and only then deleted from the store, so an interrupted
    run is safe to retry. Nothing is written if no pages are superseded.
    """
    store = warehouse.pages
    archive = warehouse.page_archive
    with staging_area(warehouse.spark) as stage:
        older_pages = _with_latest_valid_fetch_time(pages, latest_valid).where(
            "fetched_at < in_force_since"
        )
        superseded = stage(older_pages.drop("in_force_since"))
        attempts, (count,) = materialize_with_metrics(
            superseded.select(*ATTEMPT_KEY).distinct(), "count(*)"
        )
        if count:
            archived_ids = prepare_join_side(archive.lookup(attempts).select("page_id"))
            archive.add(superseded.join(archived_ids, "page_id", "left_anti"))
            store.replace(
                empty_dataframe(warehouse.spark, store.schema), withdrawn=attempts
            )


def archive_superseded(warehouse: Warehouse) -> DataFrame:
    """Run `move_superseded` on the whole page store and return the status of every page.

    Newer attempts are retained because late-arriving pages may still complete them, so extraction
    results are unchanged. A page's ``status`` is ``in_force``, ``kept`` or ``archived``.
    """
    store = warehouse.pages
    archive = warehouse.page_archive
    store.recover()
    archive.recover()
    latest_valid = materialize(latest_valid_attempts(parse_attempts(store.read())))
    move_superseded(warehouse, store.read(), latest_valid)

    status = F.expr("if(fetched_at = in_force_since, 'in_force', 'kept')")
    stored_pages = _with_latest_valid_fetch_time(store.read(), latest_valid).withColumn(
        "status", status
    )
    archived_pages = archive.read().withColumn("status", F.lit("archived"))
    return archived_pages.unionByName(stored_pages.drop("in_force_since")).selectExpr(
        "page_id",
        *ATTEMPT_KEY,
        "page",
        "status",
        "bigint(octet_length(html)) AS html_bytes"
    )
