"""Readers for the input tables, each using its declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from markbook import schema
from markbook.sources.folder import Folder, literal_path_reader

INPUT_SCHEMAS = {
    "raw_performances": schema.RAW_PERFORMANCES,
    "result_pages": schema.RESULT_PAGES,
    "raw_files": schema.RAW_FILES,
    "run_requests": schema.RUN_REQUESTS,
    "dataset_listing": schema.DATASET_LISTING,
    "config_files": schema.CONFIG_FILES,
    "extra_aliases": schema.EXTRA_ALIASES,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, landing_dir: str, table_name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Stream the Parquet files of ``table_name`` as they arrive under ``landing_dir``.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(landing_dir)


def read_parquet_folder(folder: Folder, columns: StructType) -> DataFrame:
    """Read a table maintained by a job, or return an empty DataFrame if it does not exist yet."""
    if not folder.exists():
        return empty_dataframe(folder.spark, columns)
    return literal_path_reader(folder.spark).schema(columns).parquet(folder.path)


def empty_dataframe(spark: SparkSession, columns: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in columns
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
