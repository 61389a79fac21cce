"""Ingest cleaned CSV files written by other tools, whose columns and value formats may differ."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.dates import parse_iso_date
from markbook.functions.numbers import (
    null_if_missing,
    to_finite,
    to_mark_number,
    to_whole,
)
from markbook.scaling.evaluation import compile_apart
from markbook.schema import BIGINT, CLEANED_COLUMNS, build_schema
from markbook.sources.csv_files import CsvFiles, parse_csv_files
from markbook.sources.csv_format import parse_typed_columns
from markbook.sources.tables import empty_dataframe
from markbook.sources.text_files import TextFiles

# The parser for each non-string column.
_CELL_PARSERS = {
    "wind": to_finite,
    "dob": parse_iso_date,
    "date": parse_iso_date,
    "result_score": to_whole,
    "mark_numeric": to_mark_number,
    "age_at_event": to_whole,
    "season": to_whole,
}
TYPED_COLUMNS = list(_CELL_PARSERS)
# Columns that identify whose result a rejected cell belongs to.
_ROW_CONTEXT_COLUMNS = ["sex", "discipline", "competitor"]


@dataclass(frozen=True)
class ValidatedScan:
    """Typed ``rows`` from the readable files, plus file-level and cell-level errors.

    ``skipped`` has the ``file`` and ``reason`` of each unreadable file. ``rejected`` has the
    ``file``, ``column_name`` and ``text`` of each cell that failed to parse and was set to null.
    Both include the ``line_no`` of the error in the source file.
    """

    rows: DataFrame
    skipped: DataFrame
    rejected: DataFrame


@cache
def _parsed_columns() -> dict[str, Column]:
    return {name: parser(F.col(name)) for name, parser in _CELL_PARSERS.items()}


@cache
def _rejected_values() -> dict[str, Column]:
    return {
        name: F.when(value.isNull(), null_if_missing(F.col(name)))
        for name, value in _parsed_columns().items()
    }


def cast_cleaned_columns(parsed: CsvFiles, **file_columns: Column) -> ValidatedScan:
    """Cast the 21 cleaned columns of parsed files to their types, without dropping any rows.

    Missing columns become null, as do missing-value tokens such as ``NA`` in numeric or date
    columns. Any other unparsable value, such as ``NWI`` for wind, becomes null and is reported.
    ``file_columns`` are extra columns, given as expressions over the ``file`` path.
    """
    raw_df = compile_apart(
        parsed.numbered_rows(CLEANED_COLUMNS, file=F.col("file"), **file_columns)
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in TYPED_COLUMNS)
    rejected_df = raw_df.withColumns(_rejected_values()).selectExpr(
        "file",
        "line_no",
        *file_columns,
        *_ROW_CONTEXT_COLUMNS,
        f"stack({len(TYPED_COLUMNS)}, {stack_args}) AS (column_name, text)",
    )
    typed_df = raw_df.withColumns(_parsed_columns()).select(
        *file_columns, *CLEANED_COLUMNS
    )
    return ValidatedScan(typed_df, parsed.skipped(), rejected_df.dropna(subset="text"))


def scan_cleaned_csv(files: TextFiles, **file_columns: Column) -> ValidatedScan:
    """Apply `cast_cleaned_columns` to all readable files with at least one cleaned column."""
    return cast_cleaned_columns(
        parse_csv_files(files, any_of=CLEANED_COLUMNS), **file_columns
    )


def empty_cleaned_scan(spark: SparkSession, *file_columns: str) -> ValidatedScan:
    """Return an empty `scan_cleaned_csv` result without running a Spark job."""
    rejected_columns = [
        "file",
        "line_no",
        *file_columns,
        *_ROW_CONTEXT_COLUMNS,
        "column_name",
        "text",
    ]
    return ValidatedScan(
        parse_typed_columns(
            empty_dataframe(spark, build_schema([*file_columns, *CLEANED_COLUMNS]))
        ),
        empty_dataframe(
            spark, build_schema(["file", "reason", "line_no"], line_no=BIGINT)
        ),
        empty_dataframe(spark, build_schema(rejected_columns, line_no=BIGINT)),
    )
