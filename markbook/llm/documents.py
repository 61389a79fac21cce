"""Helpers for reading corpus tables, building document keys and preserving input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def document_key() -> Column:
    """Build the non-null ``doc`` key, which sorts by ``doc_id`` and is equal only for duplicates."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_rows` and append ``results``, overwriting any columns with the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))
