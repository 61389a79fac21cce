"""The warehouse directory layout shared by all jobs.

::

    pages/               fetched pages; those of superseded fetches move to page_archive/
    raw/                 raw rows, upserted by list
    cleaned/             cleaned rows by discipline group, sorted best mark first
    datasets/seasons/    yearly and combined CSV datasets, and their splits
    datasets/all-time/   the all-time CSV dataset and its splits
    datasets/retired/    outputs removed from the release by an update
    live/                the yearly and all-time datasets that streams append to; a published
                         dataset with the same name takes precedence
    exports/             CSV per raw list, per discipline group and per year
    tables/              derived Parquet tables
    state/               queues, registries and streaming progress
    reports/             rejected records and metrics from each job's latest run
"""

from pyspark.sql import DataFrame, SparkSession

from markbook.scaling.scratch import new_scratch_folder
from markbook.schema import (
    ATTEMPT_KEY,
    BACKFILL_QUEUE,
    LIST_KEY,
    RAW_PERFORMANCES,
    STORED_PAGES,
)
from markbook.sources.cleaned_files import ValidatedScan
from markbook.sources.folder import Folder, literal_path_reader
from markbook.sources.layers import VersionedStore
from markbook.sources.registry import SeasonRegistry
from markbook.sources.stores import CleanedStore, KeyedStore


class Warehouse:
    """The stores under one root, which defaults to a new folder on shared scratch space.

    ``dataset_dir`` overrides the location of the datasets folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        dataset_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_folder(spark, "warehouse"))
        self.pages = KeyedStore(self.root / "pages", STORED_PAGES, ATTEMPT_KEY)
        self.page_archive = KeyedStore(
            self.root / "page_archive", STORED_PAGES, ATTEMPT_KEY
        )
        self.raw = VersionedStore(self.root / "raw", RAW_PERFORMANCES, LIST_KEY)
        self.cleaned = CleanedStore(self.root / "cleaned")
        self.datasets = (
            Folder(spark, dataset_dir) if dataset_dir else self.root / "datasets"
        )
        self.live = self.root / "live"
        self.exports = self.root / "exports"
        self.tables = self.root / "tables"
        self.state = self.root / "state"
        self.reports = self.root / "reports"
        self.backfill_queue = KeyedStore(
            self.state / "backfill_queue", BACKFILL_QUEUE, LIST_KEY
        )
        self.finished_seasons = SeasonRegistry(self.state / "finished_seasons")

    def report_losses(self, scan: ValidatedScan) -> DataFrame:
        """Write a scan's ``damaged_files`` and ``rejected_cells`` reports; return the latter."""
        save(scan.skipped, self.reports / "damaged_files")
        return save(scan.rejected, self.reports / "rejected_cells")


def save(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``df`` and read it back."""
    df.write.parquet(folder.path, mode="overwrite")
    return literal_path_reader(folder.spark).schema(df.schema).parquet(folder.path)
