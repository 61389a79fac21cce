"""Queries that replay an input table through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from markbook.plans.warehouse import Warehouse
from markbook.queries.inputs import Inputs
from markbook.streaming.job import StreamJob
from markbook.streaming.pages import AttemptStatus, FetchHealth, ListIngest
from markbook.streaming.performances import (
    AllTimePublisher,
    SeasonLeaders,
    SeasonPublisher,
)
from markbook.streaming.replay import replay
from markbook.streaming.uploads import UploadIngest


def _replay_table(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, Inputs(job.warehouse.spark, data_dir).table(job.table))


def incremental_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract lists incrementally, processing only those with newly arrived pages."""
    return _replay_table(ListIngest(Warehouse(spark, output_dir)), data_dir)


def stream_attempt_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each fetch attempt as its pages arrive, and report when its list became ready."""
    return _replay_table(AttemptStatus(Warehouse(spark, output_dir)), data_dir)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor fetch health per source and hour: pages, failures and late arrivals."""
    return _replay_table(FetchHealth(Warehouse(spark, output_dir)), data_dir)


def stream_clean_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean season rows as they arrive and append them to the yearly datasets exactly once."""
    countries = Inputs(spark, data_dir).countries()
    return _replay_table(
        SeasonPublisher(Warehouse(spark, output_dir), countries), data_dir
    )


def stream_all_time_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the all-time dataset deduplicated as new rows arrive."""
    countries = Inputs(spark, data_dir).countries()
    return _replay_table(
        AllTimePublisher(Warehouse(spark, output_dir), countries), data_dir
    )


def stream_season_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of the leading mark per season and event."""
    return _replay_table(SeasonLeaders(Warehouse(spark, output_dir)), data_dir)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded lists as they arrive, using the latest readable file for each path."""
    return _replay_table(UploadIngest(Warehouse(spark, output_dir)), data_dir)
