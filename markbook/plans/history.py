"""Persisted history (SCD Type 2) of when each result appeared on each list."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators import extraction, history
from markbook.plans.warehouse import Warehouse
from markbook.schema import LIST_KEY
from markbook.sources.stores import KeyedStore


class ListingHistory:
    """The ``tables/listing_history`` table: one row per list, result and validity period."""

    def __init__(self, warehouse: Warehouse) -> None:
        folder = warehouse.tables / "listing_history"
        self._store = KeyedStore(folder, history.LISTING_HISTORY, LIST_KEY)

    def merge(self, pages: DataFrame) -> None:
        """Close and open validity periods for the fetch attempts in ``pages``.

        An attempt's pages must not be split across calls. Merging is idempotent and
        order-independent, and an incomplete attempt can be resubmitted later.
        """
        self.merge_fetches(extraction.read_fetches(pages))

    def merge_fetches(self, fetches: extraction.Fetches) -> None:
        """Like `merge`, but for pages already parsed and checked for completeness."""
        self._store.recover()
        existing_history = self._store.lookup(fetches.attempts)
        self._store.replace(history.extend_history(existing_history, fetches))

    def read(self) -> DataFrame:
        """Return all validity periods; ``valid_to`` is null for currently listed results."""
        return history.select_periods(self._store.read())

    def lists_at(self, as_of: datetime) -> DataFrame:
        """Return the results on each list as of the given timestamp."""
        as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
        is_active = (F.col("valid_from") <= as_of_ts) & F.coalesce(
            F.col("valid_to") > as_of_ts, F.lit(True)
        )
        return self.read().where(is_active).select(*history.LISTED_RESULT_KEY)
