"""Streaming jobs that process raw performance rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from markbook.analytics.rankings import SEASON_LEADERS_SCHEMA, season_leaders
from markbook.functions.disciplines import BUILT_IN_ALIASES
from markbook.functions.labels import ALL_TIME_DATASET, yearly_dataset_name
from markbook.operators.cleaning import clean
from markbook.operators.datasets import season_rows
from markbook.plans.warehouse import Warehouse, save
from markbook.schema import CLEANED_COLUMNS
from markbook.scope import ALL_TIME, SEASONS, Scope
from markbook.session import temporary_setting
from markbook.sources.csv_format import (
    WRITE_OPTIONS,
    format_typed_columns,
    parse_typed_columns,
    scan_csv_folder,
)
from markbook.sources.datasets import (
    dataset_folder,
    find_datasets,
    read_datasets,
    save_partitioned,
    with_list_year,
)
from markbook.sources.tables import read_parquet_folder
from markbook.streaming.job import StreamJob

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class SeasonPublisher(StreamJob):
    """Cleans season rows and appends them to yearly CSV datasets in ``live/seasons``.

    Each batch writes to its own partition of a dataset and overwrites that partition on retry.
    """

    name = "season_publisher"
    table = "raw_performances"

    def __init__(
        self,
        warehouse: Warehouse,
        countries: DataFrame,
        aliases: Mapping[str, str] = BUILT_IN_ALIASES,
    ) -> None:
        super().__init__(warehouse)
        self._clean = partial(clean, countries=countries, aliases=aliases)
        self._folder = warehouse.live / SEASONS

    def result(self) -> DataFrame:
        df = read_datasets(self.warehouse.spark, find_datasets(self._folder).values())
        return with_list_year(df).drop("file_name")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._clean(season_rows(stream_df)).writeStream.foreachBatch(
            self._add_batch
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = {"dataset": yearly_dataset_name(), "batch": F.lit(batch_id)}
        output_df = batch_df.withColumns(partition_cols).select(
            *CLEANED_COLUMNS, *partition_cols
        )
        save_partitioned(
            format_typed_columns(output_df),
            self._folder,
            list(partition_cols),
            keep_others=True,
        )


class AllTimePublisher(StreamJob):
    """Cleans and deduplicates all-time rows, appending new ones to a ``live/all-time`` dataset."""

    name = "all_time_publisher"
    table = "raw_performances"

    def __init__(
        self,
        warehouse: Warehouse,
        countries: DataFrame,
        aliases: Mapping[str, str] = BUILT_IN_ALIASES,
    ) -> None:
        super().__init__(warehouse)
        self._clean = partial(clean, countries=countries, aliases=aliases)
        self._folder = dataset_folder(warehouse.live / ALL_TIME, ALL_TIME_DATASET)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Use RocksDB: with one entry per distinct row, the state is too large for the JVM heap.
        with temporary_setting(
            stream_df.sparkSession, _STATE_PROVIDER, _ROCKSDB_PROVIDER
        ):
            return super().start(stream_df, trigger_interval)

    def result(self) -> DataFrame:
        return parse_typed_columns(
            scan_csv_folder(self._folder, [*CLEANED_COLUMNS, "batch"])
        ).drop("batch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Unlike dropDuplicates, an aggregation deduplicates map-side before the shuffle. A row is
        # new if the timestamps of the first and last batches containing it are equal.
        return (
            self._clean(Scope(ALL_TIME).restrict(stream_df))
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(*CLEANED_COLUMNS)
            .agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
            .writeStream.outputMode("update")
            .foreachBatch(self._add_batch)
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = format_typed_columns(
            batch_df.where("is_new").drop("is_new")
        ).write.options(**WRITE_OPTIONS)
        writer.csv((self._folder / f"batch={batch_id}").path, mode="overwrite")


class SeasonLeaders(StreamJob):
    """Maintains the output of `season_leaders` as a table.

    The table has one row per season and event, and each batch overwrites it in full.
    """

    name = "season_leaders"
    table = "raw_performances"

    def result(self) -> DataFrame:
        return read_parquet_folder(
            self.warehouse.tables / self.name, SEASON_LEADERS_SCHEMA
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        folder = self.warehouse.tables / self.name
        writer = season_leaders(clean(stream_df)).writeStream.outputMode("complete")
        return writer.foreachBatch(lambda batch_df, _: save(batch_df, folder))
