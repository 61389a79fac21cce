"""Streaming job that ingests uploaded CSV lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from markbook.operators import uploads
from markbook.plans.warehouse import Warehouse, save
from markbook.scaling.scratch import materialize
from markbook.schema import BIGINT, INT, RAW_COLUMNS, TIMESTAMP, build_schema
from markbook.sources.stores import KeyedStore
from markbook.streaming.job import StreamJob

UPLOADED_LISTS = build_schema(
    ["path", "row_no", "file_id", *RAW_COLUMNS, "mode", "list_year", "modified_at"],
    row_no=INT,
    file_id=BIGINT,
    modified_at=TIMESTAMP,
)


class UploadIngest(StreamJob):
    """Stores the rows of the latest readable, non-empty file for each path.

    Versions are ordered by ``modified_at`` and then ``file_id``, regardless of arrival order.
    Unreadable files are reported in ``reports/upload_quarantine``.
    """

    name = "upload_ingest"
    table = "raw_files"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._store = KeyedStore(
            warehouse.tables / "uploaded_lists", UPLOADED_LISTS, ["path"]
        )

    def result(self) -> DataFrame:
        return self._store.read().select("path", "row_no", "file_id", *RAW_COLUMNS)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.recover()
        parsed_df = materialize(uploads.parse_lists(batch_df))
        quarantine_dir = self.warehouse.reports / f"upload_quarantine/batch={batch_id}"
        save(uploads.unreadable_files(parsed_df), quarantine_dir)

        version_cols = ["path", "modified_at", "file_id"]
        valid_files_df = parsed_df.where("status = 'ok' AND size(records) > 0")
        existing_df = self._store.lookup(valid_files_df).where("row_no = 1")
        latest_versions_df = (
            valid_files_df.select(*version_cols)
            .unionByName(existing_df.select(*version_cols))
            .groupBy("path")
            .agg(F.max(F.struct("modified_at", "file_id")).alias("newest"))
            .select("path", "newest.*")
        )
        latest_files_df = valid_files_df.join(
            latest_versions_df, version_cols, "left_semi"
        )
        updates_df = uploads.file_rows(
            latest_files_df, ["path", "mode", "list_year", "modified_at"]
        )
        self._store.replace(updates_df)
