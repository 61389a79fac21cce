"""Streaming state for parsed pages, retained because a late page can complete any fetch attempt."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from markbook.operators.extraction import latest_valid_attempts, evaluate_attempts
from markbook.scaling.joins import join_summary
from markbook.scaling.scratch import staging_area
from markbook.schema import (
    ATTEMPT_KEY,
    BIGINT,
    BOOLEAN,
    INT,
    LIST_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from markbook.sources.folder import Folder
from markbook.sources.layers import LayeredStore
from markbook.sources.stores import PARTITION_COLUMNS, KeyedStore

LOGGED_PAGES = build_schema(
    [
        *ATTEMPT_KEY,
        *"page ok stored_at ends_list results usable_rows batch entry is_floor".split(),
    ],
    page=INT,
    ok=BOOLEAN,
    stored_at=TIMESTAMP,
    ends_list=BOOLEAN,
    results=ArrayType(ArrayType(TEXT)),
    usable_rows=INT,
    batch=BIGINT,
    entry=BIGINT,
    is_floor=BOOLEAN,
)
_LAST_BATCH = "_LAST_BATCH"
_PAGE_BYTES = 512


class _ColdPages(KeyedStore):
    _row_bytes = _PAGE_BYTES


class PageLog(LayeredStore):
    """Log of parsed pages keyed by list. Each batch is written once, as one layer per bucket.

    Compaction archives attempts older than a list's latest valid attempt to a cold table, so the
    log size scales with the live attempts. Each list's archived attempts are replaced by one
    ``is_floor`` marker row with their latest fetch time; all later attempts are fully in the log.
    The cold table is read only when a redelivered page invalidates the latest valid attempt, and
    then only the affected list's bucket is scanned.
    """

    _row_bytes = _PAGE_BYTES

    def __init__(self, folder: Folder, cold: Folder) -> None:
        super().__init__(folder, LOGGED_PAGES, LIST_KEY)
        self._cold = _ColdPages(cold, LOGGED_PAGES, LIST_KEY)

    def recover(self) -> None:
        super().recover()
        self._cold.recover()

    def record(self, parsed_df: DataFrame, batch_id: int) -> set[str]:
        """Idempotently append a batch of checkpointed pages and return the affected buckets."""
        self.recover()
        self._open_sections(parsed_df)
        entries_df = parsed_df.selectExpr(
            "*",
            f"{batch_id}L AS batch",
            "monotonically_increasing_id() AS entry",
            "false AS is_floor",
        )
        bucketed_df = self._placed(entries_df)
        if self._last_batch() != batch_id:
            self._add_layer(bucketed_df, batch_id)
            self.folder.add_file(_LAST_BATCH, f"{batch_id}\n")
        return self._partitions_of(bucketed_df)

    def _last_batch(self) -> int | None:
        """Return the last committed batch ID, or None if its marker is missing or truncated."""
        commit_marker = self.folder.text_of(_LAST_BATCH) or ""
        return int(commit_marker) if commit_marker.endswith("\n") else None

    def live_pages(self, buckets: Collection[str]) -> DataFrame:
        """Return the live pages and floor markers in the given buckets."""
        return self._scan(buckets).drop(*PARTITION_COLUMNS)

    def has_cold_pages(self) -> bool:
        """Return whether any superseded attempt has been archived to the cold table."""
        return self._cold.folder.exists()

    def all_pages(self, list_keys_df: DataFrame) -> DataFrame:
        """Return all live and archived pages for the given lists, deduplicated."""
        pages_df = self._cold.lookup(list_keys_df).union(self.lookup(list_keys_df))
        # An interrupted compaction can leave pages in both the log and the cold table.
        return pages_df.where("NOT is_floor").dropDuplicates(["batch", "entry"])

    def settle(self, buckets: Collection[str]) -> None:
        """Compact a batch's buckets as needed. Call only after its pages have been processed."""
        self._tidy(buckets)

    def _compact(self, buckets: Collection[str]) -> None:
        # A partially written batch must remain a separate layer so a retry can overwrite it.
        last_batch_id = self._last_batch()
        if last_batch_id is None or any(
            max(self._layers(bucket)) > last_batch_id for bucket in buckets
        ):
            return
        pages_df = self._scan(buckets)
        latest_attempts_df = latest_valid_attempts(
            evaluate_attempts(pages_df.where("NOT is_floor"))
        )
        cutoffs_df = latest_attempts_df.selectExpr(*LIST_KEY, "fetched_at AS since")
        joined_df = join_summary(pages_df, cutoffs_df, LIST_KEY, "left")
        is_stale = F.expr("is_floor OR (fetched_at < since) IS TRUE")
        superseded_df = (
            joined_df.where(is_stale).where("NOT is_floor").select(*self.schema.names)
        )
        with staging_area(self.folder.spark) as stage:
            self._cold.add(stage(superseded_df))
        floor_markers_df = (
            joined_df.where(is_stale)
            .groupBy(*LIST_KEY, *PARTITION_COLUMNS)
            .agg(F.max("fetched_at").alias("fetched_at"), F.lit(True).alias("is_floor"))
        )
        live_df = joined_df.where(~is_stale).drop("since")
        self._rewrite(live_df.unionByName(floor_markers_df, allowMissingColumns=True))
