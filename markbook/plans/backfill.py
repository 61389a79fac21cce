"""Backfill past seasons through a durable queue, so that the job can be stopped and resumed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators import coverage, extraction
from markbook.plans.warehouse import Warehouse
from markbook.scaling.joins import null_safe_join, join_summary
from markbook.scaling.scratch import materialize
from markbook.schema import LIST_KEY
from markbook.scope import SEASONS, Scope


class Backfill:
    """Manage the queue in ``state/backfill_queue``. All progress is persisted, not held in memory."""

    def __init__(self, warehouse: Warehouse, as_of: date) -> None:
        self._warehouse = warehouse
        self._as_of = as_of
        self._queue = warehouse.backfill_queue
        self._queue.recover()

    def enqueue(self, requests: DataFrame, catalog: DataFrame) -> None:
        """Queue the lists of requested past seasons that are neither finished nor queued yet."""
        finished = self._warehouse.finished_seasons.read()
        seasons = coverage.open_seasons(requests, finished, self._as_of).where(
            "NOT is_current"
        )
        lists = coverage.expand_targets_to_lists(
            seasons.withColumn("mode", F.lit(SEASONS)), catalog
        )
        self._queue.replace(
            null_safe_join(lists, self._queue.read(), LIST_KEY, "left_anti").selectExpr(
                *LIST_KEY,
                "'pending' AS status",
                "CAST(NULL AS timestamp_ntz) AS settled_at",
                "0L AS tries",
                "0L AS row_count",
            )
        )

    def pending_years(self) -> list[int]:
        """Return the years that still have pending lists, oldest first."""
        years = self._pending().select("list_year").distinct()
        return sorted(row.list_year for row in years.collect())

    def work_year_by_year(self, pages: DataFrame) -> None:
        """Process the whole queue, committing after each year."""
        self._register_finished()
        for year in self.pending_years():
            self.work(pages, [year])

    def work(self, pages: DataFrame, years: Sequence[int]) -> None:
        """Process the pending lists of ``years`` using the pages stored so far.

        Raw rows are written first, then the queue, then the finished-seasons registry, so an
        interruption at any point only causes an idempotent step to be repeated.
        """
        in_years = F.col("list_year").isin(list(years))
        pending = self._pending().where(in_years)
        eligible_pages = coverage.filter_fetched_as_of(
            Scope(SEASONS).restrict(pages), self._as_of
        ).where(in_years & coverage.is_fetched_out_of_season())
        pending_pages = join_summary(
            eligible_pages, pending.select(*LIST_KEY), LIST_KEY, "left_semi"
        )
        parsed = extraction.parse_and_materialize(pending_pages, materialize)
        queue_updates = materialize(
            coverage.resolve_queued_lists(pending, extraction.evaluate_attempts(parsed))
        )
        selected_attempts = queue_updates.where("status = 'written'").selectExpr(
            *LIST_KEY, "settled_at AS fetched_at", "end_page"
        )
        self._warehouse.raw.replace(extraction.attempt_rows(parsed, selected_attempts))
        self._queue.replace(queue_updates)
        self._register_finished()

    def status(self) -> DataFrame:
        """Return all queued lists. ``season_done`` is true if the source and year have none pending."""
        return null_safe_join(
            self._queue.read().drop("mode"), self._seasons(), coverage.SOURCE_SEASON_KEY
        )

    def _register_finished(self) -> None:
        self._warehouse.finished_seasons.add(self._seasons().where("season_done"))

    def _pending(self) -> DataFrame:
        return self._queue.read().where("status = 'pending'")

    def _seasons(self) -> DataFrame:
        is_done = F.expr("bool_and(status != 'pending') AS season_done")
        return self._queue.read().groupBy(*coverage.SOURCE_SEASON_KEY).agg(is_done)
