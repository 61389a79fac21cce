"""The input tables of a data folder and the derived views shared by queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics.performances import valid_performances
from markbook.operators.cleaning import clean
from markbook.scaling.partitioning import repartition_small_scan
from markbook.sources import configuration
from markbook.sources.configuration import OPTIONS_FILE
from markbook.sources.tables import read_table

# The default as-of date for queries. It is fixed so that runs are reproducible.
DEFAULT_AS_OF = date(2026, 6, 30)

EDITED_OPTIONS_FILE = "options_edited.json"


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the Parquet tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str
    config_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def raw(self) -> DataFrame:
        """Read the raw performance rows."""
        return self.table("raw_performances")

    def pages(self) -> DataFrame:
        """Read the stored pages, repartitioned for parallel parsing."""
        return repartition_small_scan(self.table("result_pages"))

    def files(self) -> DataFrame:
        """Read the uploaded files, repartitioned for parallel parsing."""
        return repartition_small_scan(self.table("raw_files"))

    def requests(self) -> DataFrame:
        """Read the log of requested fetch runs."""
        return self.table("run_requests")

    def config_files(self) -> DataFrame:
        """Read the JSON configs from ``config_dir`` if set, else the ``config_files`` table."""
        if self.config_dir is None:
            return self.table("config_files")
        return configuration.read_config_folder(self.spark, self.config_dir)

    def catalog(self, file_name: str = OPTIONS_FILE) -> DataFrame:
        """Return the discipline catalog from a configuration file."""
        return configuration.discipline_catalog(self.config_files(), file_name)

    def countries(self, file_name: str = OPTIONS_FILE) -> DataFrame:
        """Return the country registry from a configuration file."""
        return configuration.country_registry(self.config_files(), file_name)

    def finished_seasons(self) -> DataFrame:
        """Return the years marked as finished in the configuration."""
        return configuration.finished_seasons(self.config_files())

    def cleaned(self, countries: bool = True) -> DataFrame:
        """Return the cleaned rows. Pass ``countries=False`` to skip reading the country registry."""
        return clean(
            repartition_small_scan(self.raw()), self.countries() if countries else None
        )

    def valid(self, countries: bool = True) -> DataFrame:
        """Return one row per valid individual result."""
        return valid_performances(self.cleaned(countries))
