"""Streaming jobs that process fetched pages."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from markbook.functions.dates import hour_start
from markbook.operators import extraction
from markbook.plans.warehouse import Warehouse
from markbook.scaling.joins import null_safe_join, join_summary
from markbook.scaling.scratch import materialize, materialize_with_metrics, staged
from markbook.schema import (
    ATTEMPT_KEY,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    LIST_KEY,
    TIMESTAMP,
    build_schema,
)
from markbook.sources.stores import KeyedStore
from markbook.streaming.job import StreamJob
from markbook.streaming.page_log import PageLog

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_PAGE_SUMMARY = build_schema(
    [*ATTEMPT_KEY, "page", "ok", "stored_at", "ends_list", "usable_rows", "batch"],
    page=INT,
    ok=BOOLEAN,
    stored_at=TIMESTAMP,
    ends_list=BOOLEAN,
    usable_rows=INT,
    batch=BIGINT,
)

ATTEMPT_STATUS = build_schema(
    [*ATTEMPT_KEY, "status", "end_page", "ready_at"], end_page=INT, ready_at=TIMESTAMP
)

_PAGE_TOTALS = dict.fromkeys(
    ["pages", "failed_pages", "late_pages", "html_bytes"], BIGINT
)
FETCH_HEALTH = build_schema(
    ["source_id", "hour_start", *_PAGE_TOTALS, "failure_rate"],
    hour_start=TIMESTAMP,
    failure_rate=DOUBLE,
    **_PAGE_TOTALS,
)


def _year_section(moment: str) -> Column:
    return F.coalesce(F.year(moment).cast("string"), F.lit("undated"))


def _index_pages(
    index: KeyedStore, summaries_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch to the page index and return all pages for the affected keys.

    An attempt's pages can span any number of batches. Unlike per-key streaming state, the index
    never needs to hold an entire list in one task, and only the affected buckets are read.
    """
    index.recover()
    batch_df = summaries_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    existing_df = index.lookup(batch_df).where(F.col("batch") != batch_id)
    merged_df = materialize(
        existing_df.unionByName(batch_df.select(*index.schema.names))
    )
    index.replace(merged_df)
    return merged_df


class ListIngest(StreamJob):
    """Incrementally extracts pages into the raw store, parsing each page only once.

    The result matches a full extraction of all pages received so far. Each batch appends its parsed
    pages to the `PageLog`, evaluates the affected lists, and appends a new version of each changed
    list to the raw store. Existing data is rewritten only when its bucket is compacted.
    """

    name = "list_ingest"
    table = "result_pages"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.log = PageLog(
            self.state / "page_log", cold=self.state / "superseded_pages"
        )

    def result(self) -> DataFrame:
        return self.warehouse.raw.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = extraction.parse_and_materialize(batch_df, materialize)
        buckets = self.log.record(parsed_df, batch_id)
        list_keys_df = parsed_df.select(*LIST_KEY).distinct()
        pages_df = join_summary(
            self.log.live_pages(buckets), list_keys_df, LIST_KEY, "left_semi"
        )
        pages_df, attempts_df = self._judged(pages_df)
        is_new = F.col("batch") == batch_id
        changed_df = materialize(
            extraction.changed_lists(pages_df, attempts_df, is_new)
        )
        extracted_df = extraction.attempt_rows(pages_df, changed_df)
        self.warehouse.raw.append(
            extracted_df, withdrawn=changed_df.where("fetched_at IS NULL")
        )
        self.log.settle(buckets)

    def _judged(self, log_df: DataFrame) -> extraction.Fetches:
        """Evaluate attempts, falling back to archived pages for lists with no valid live attempt."""
        live_df = log_df.where("NOT is_floor")
        attempts_df = materialize(extraction.evaluate_attempts(live_df))
        if not self.log.has_cold_pages():
            return extraction.Fetches(live_df, attempts_df)
        floor_markers_df = log_df.where("is_floor").selectExpr(
            *LIST_KEY, "fetched_at AS floor"
        )
        joined_df = null_safe_join(
            floor_markers_df,
            extraction.latest_valid_attempts(attempts_df),
            LIST_KEY,
            "left",
        )
        fallback_keys_df = joined_df.where("(fetched_at > floor) IS NOT TRUE").select(
            *LIST_KEY
        )
        fallback_keys_df, (fallback_count,) = materialize_with_metrics(
            fallback_keys_df, "count(*)"
        )
        if not fallback_count:
            return extraction.Fetches(live_df, attempts_df)
        unaffected_df = join_summary(live_df, fallback_keys_df, LIST_KEY, "left_anti")
        pages_df = staged(
            unaffected_df.unionByName(self.log.all_pages(fallback_keys_df))
        )
        return extraction.Fetches(
            pages_df, materialize(extraction.evaluate_attempts(pages_df))
        )


class AttemptStatus(StreamJob):
    """Tracks the status of each fetch attempt: ``complete``, ``failed`` or ``waiting``."""

    name = "attempt_status"
    table = "result_pages"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        partition_fn = partial(_year_section, "fetched_at")
        self._index = KeyedStore(
            self.state / "page_index", _PAGE_SUMMARY, ATTEMPT_KEY, partition_fn
        )
        self._store = KeyedStore(
            warehouse.tables / self.name, ATTEMPT_STATUS, ATTEMPT_KEY, partition_fn
        )

    def result(self) -> DataFrame:
        return self._store.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries_df = extraction.page_summaries(batch_df)
        attempts_df = extraction.evaluate_attempts(
            _index_pages(self._index, summaries_df, batch_id)
        )
        status_sql = "CASE WHEN complete THEN 'complete' WHEN broken THEN 'failed' ELSE 'waiting' END"
        self._store.replace(attempts_df.withColumn("status", F.expr(status_sql)))


def hourly_health(pages_df: DataFrame) -> DataFrame:
    """Aggregate page, failure, late-arrival and byte counts by source and fetch hour."""
    return (
        pages_df.groupBy(
            "source_id", hour_start(F.col("fetched_at")).alias("hour_start")
        )
        .agg(
            F.count("*").alias("pages"),
            F.expr("count_if(NOT ok) AS failed_pages"),
            F.expr(
                f"count_if(stored_at > fetched_at + {LATENESS_THRESHOLD}) AS late_pages"
            ),
            F.expr("coalesce(sum(octet_length(html)), 0) AS html_bytes"),
        )
        .withColumn("failure_rate", F.expr("failed_pages / pages"))
    )


class FetchHealth(StreamJob):
    """Maintains the `hourly_health` metrics; each batch upserts totals for the affected hours."""

    name = "fetch_health"
    table = "result_pages"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        folder = warehouse.tables / self.name
        key_cols = ["source_id", "hour_start"]
        self._store = KeyedStore(
            folder, FETCH_HEALTH, key_cols, partial(_year_section, "hour_start")
        )

    def result(self) -> DataFrame:
        return self._store.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = hourly_health(stream_df).writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: self._store.replace(batch_df))
