"""Persistent registry of completed seasons that no longer need to be fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.schema import ORIGIN_COLUMNS, build_schema
from markbook.scope import SEASONS, Scope
from markbook.sources.folder import Folder
from markbook.sources.stores import KeyedStore

_KEY = ["source_id", "list_year"]


class SeasonRegistry:
    """Completed seasons, unique by source and year. A null source means all sources."""

    def __init__(self, folder: Folder) -> None:
        self._store = KeyedStore(folder, build_schema(ORIGIN_COLUMNS), _KEY)

    def read(self) -> DataFrame:
        """Return the ``source_id`` and ``list_year`` of every completed season."""
        return self._store.read().select(*_KEY)

    def add(self, seasons_df: DataFrame) -> None:
        """Register seasons as completed. Already registered seasons are unchanged."""
        self._store.replace(
            seasons_df.select(*_KEY, F.lit(SEASONS).alias("mode")).distinct()
        )

    def reopen(self, year: int) -> None:
        """Remove a year from the registry for all sources."""
        self._store.clear(Scope(SEASONS, year))
