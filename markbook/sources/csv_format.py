"""The CSV dialect for all published output, and helpers to read it back losslessly."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from markbook.schema import (
    CLEANED_COLUMNS,
    CLEANED_PERFORMANCES,
    INT,
    TEXT,
    build_schema,
)
from markbook.sources.folder import Folder, literal_path_reader
from markbook.sources.tables import empty_dataframe
from markbook.sources.text_files import load_paths

# RFC 4180 quoting. Whitespace is preserved, null is an empty field and an empty string is "".
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so keep part files below about 100 MB.
WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": "500000"}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
# Use a null sentinel that no file contains, so only unquoted empty fields are read as null.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": uuid4().hex}

_COLUMN_TYPES = {
    field.name: field.dataType
    for field in CLEANED_PERFORMANCES
    if field.name in CLEANED_COLUMNS and field.dataType != TEXT
}


def format_typed_columns(df: DataFrame) -> DataFrame:
    """Format typed columns as strings for output: ISO dates, and ``inf`` for an invalid mark."""
    format_exprs = {name: f"CAST({name} AS string)" for name in _COLUMN_TYPES}
    format_exprs["mark_numeric"] = (
        "replace(CAST(mark_numeric AS string), 'Infinity', 'inf')"
    )
    return df.selectExpr(
        *(f"{format_exprs.get(name, name)} AS {name}" for name in df.columns)
    )


def _try_cast_sql(name: str) -> str:
    if name not in _COLUMN_TYPES:
        return name
    if _COLUMN_TYPES[name] == INT:
        # DataFrame libraries write integers as "22.0" when a column contains nulls.
        return f"try_cast(try_cast({name} AS double) AS int)"
    return f"try_cast({name} AS {_COLUMN_TYPES[name].simpleString()})"


def parse_typed_columns(df: DataFrame) -> DataFrame:
    """Cast string columns back to their types; the inverse of `format_typed_columns`."""
    return df.selectExpr(*(f"{_try_cast_sql(name)} AS {name}" for name in df.columns))


def scan_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str], **options: str
) -> DataFrame:
    """Read CSV files with the given columns; by default, any schema mismatch fails the job."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false"}
    reader = literal_path_reader(spark).format("csv").schema(build_schema(columns))
    return load_paths(
        spark, reader.options(**READ_OPTIONS | strict_options | options), paths
    )


def scan_csv_folder(folder: Folder, columns: Sequence[str]) -> DataFrame:
    """Read all files under a folder with `scan_csv`; a missing folder yields an empty DataFrame."""
    if not folder.exists():
        return empty_dataframe(folder.spark, build_schema(columns))
    return scan_csv(folder.spark, [folder.path], columns)
