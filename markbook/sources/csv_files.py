"""A splittable CSV reader for files of any size and schema.

Spark's built-in reader uses a single task per multiline file, applies one header to all files in
a scan, and lets an unclosed quote consume the rest of a file. This module reads files as lines in
byte ranges instead:

1. Each line sets the quote state regardless of its previous value, toggles it, or leaves it
   unchanged. So does a whole range, so a running sum over one row per range identifies the ranges
   that start inside quotes.
2. In ranges with quoted line breaks, the same running sum over the lines, without their text,
   groups them into records. Only those lines are aggregated; all others are parsed in place.
3. Records are split into positional fields and joined to each file's header and validation result.

No step holds more than one range and one record at a time. See `csv_text` for the dialect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from markbook.functions.csv_text import parse_fields, line_ends_inside_quotes
from markbook.scaling.joins import null_safe_join, prepare_join_side, join_summary
from markbook.scaling.scratch import materialize, staged, staging_area
from markbook.session import temporary_setting
from markbook.sources.text_files import TextFiles

# Spark's default open cost of 4 MiB would create one task per 32 files for a tree of small lists.
_OPEN_COST = "spark.sql.files.openCostInBytes", str(256 << 10)
# Past 128 files, a task would fall back to sorting all its lines, although the aggregates are small.
_SORT_FALLBACK_THRESHOLD = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    "16384",
)

# Maps each error reason to its SQL condition and line number column. The first match is reported.
_FILE_ERROR_CHECKS = {
    "open_quote": ("never_closed", "unclosed_line"),
    "bad_encoding": ("misencoded_line IS NOT NULL", "misencoded_line"),
    "no_header": ("has_header IS NOT TRUE", "header_line"),
    "bad_record": ("uneven_line IS NOT NULL", "uneven_line"),
}

_RANGE_KEY = ["file", "start"]
_LINE_NO = "line_id + shift AS line_no"
_PRECEDING_ROWS = Window.unboundedPreceding, -1
_ALL_ROWS = Window.unboundedPreceding, Window.unboundedFollowing


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files. ``files`` has one row per file, with a ``reason`` if it is unreadable.

    Each row also has the ``file`` path, ``size_bytes``, the number of ``lines``, the ``header``
    and the ``row_count`` excluding the header. Line numbers are 1-based and count blank lines; a
    record's ``line_no`` is that of its first line.
    """

    files: DataFrame
    _records: DataFrame

    def skipped(self) -> DataFrame:
        """Return each unreadable ``file`` with its ``reason`` and first offending ``line_no``."""
        return self.files.dropna(subset="reason").select("file", "reason", "line_no")

    def rows(self, columns: Sequence[str], **file_columns: Column) -> DataFrame:
        """Return the records of readable files, resolving ``columns`` by name in each header.

        Missing columns and empty fields are null, and ``""`` is an empty string. ``file_columns``
        are extra columns, given as expressions over the ``file`` path.
        """
        return self.numbered_rows(columns, **file_columns).drop("line_no")

    def numbered_rows(
        self, columns: Sequence[str], **file_columns: Column
    ) -> DataFrame:
        """Return `rows` with an additional ``line_no`` column."""
        index_exprs = (
            f"int(array_position(header, '{name}')) - 1 AS `{name}`" for name in columns
        )
        readable_df = self.files.where("reason IS NULL").withColumns(file_columns)
        layouts_df = readable_df.selectExpr(
            "file_id", "row_count", *file_columns, *index_exprs
        )
        joined_df = join_summary(
            self._records, layouts_df, ["file_id"], has_counts=True
        )
        value_exprs = (f"get(fields, `{name}`) AS `{name}`" for name in columns)
        return joined_df.selectExpr(*file_columns, "line_no", *value_exprs)


def require_no_skipped_files(skipped_df: DataFrame) -> None:
    """Raise ValueError with the location of one error if `CsvFiles.skipped` has any rows."""
    if error := skipped_df.first():
        location = f" at line {error.line_no}" if error.line_no else ""
        raise ValueError(f"cannot read {error.file}: {error.reason}{location}")


def _quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state transition and a ``line_id`` that increases within a range."""
    line, from_outside, from_inside = map(
        F.col, ("line", "from_outside", "from_inside")
    )
    return (
        lines_df.withColumn("line_id", F.monotonically_increasing_id())
        .withColumn("from_outside", line_ends_inside_quotes(line, open_before=False))
        .withColumn("from_inside", line_ends_inside_quotes(line, open_before=True))
        .withColumn(
            "fixed", F.when(from_outside == from_inside, from_outside.cast("int"))
        )
        .withColumn("flips", (from_outside & ~from_inside).cast("int"))
        .withColumns(
            {"is_utf8": F.is_valid_utf8(line), "is_blank": line.isin("", "\r")}
        )
    )


def _with_quote_state(
    transitions_df: DataFrame, window: WindowSpec, initial: Column
) -> DataFrame:
    """Add flags for whether each row starts (``inside``) and ends (``ends_inside``) inside quotes.

    A transition sets the state to ``fixed``, unless that is null, then toggles it ``flips`` times.
    """
    preceding = window.rowsBetween(*_PRECEDING_ROWS)
    cumulative_df = transitions_df.withColumn(
        "flips_before", F.coalesce(F.sum("flips").over(preceding), F.lit(0))
    )
    correction = F.last(F.expr("fixed + flips_before"), ignorenulls=True).over(
        preceding
    )
    state = F.col("flips_before") + F.coalesce(correction, initial.cast("int"))
    ends_inside = F.expr("(nvl(fixed, int(inside)) + flips) % 2 = 1")
    return cumulative_df.withColumn("inside", state % 2 == 1).withColumn(
        "ends_inside", ends_inside
    )


def _byte_ranges(transitions_df: DataFrame) -> DataFrame:
    """Aggregate line transitions into one row per byte range.

    If a range ``continues`` a record, ``owner`` is the range where that record starts. A range is
    identified by the ID of its first line, and a file by the ID of its header line. Adding a
    range's ``shift`` to a line ID gives the line number in the file.
    """
    reset_line_id = F.when(F.col("fixed").isNotNull(), F.col("line_id"))
    flips_after_reset = "size(filter(flipping, id -> id > nvl(last_fixing, -1)))"
    ranges_df = (
        transitions_df.groupBy("file", "size_bytes", "start")
        .agg(
            F.count("*").alias("lines"),
            F.expr("min(line_id) AS range_id"),
            F.expr("min(if(is_blank, NULL, line_id)) AS first_text"),
            F.expr("min(if(is_utf8, NULL, line_id)) AS first_misencoded"),
            F.expr("bool_or(from_outside) AS can_open"),
            F.expr("bool_or(NOT from_inside) AS can_close"),
            F.max(reset_line_id).alias("last_fixing"),
            F.max_by("fixed", reset_line_id).alias("fixed"),
            F.expr("collect_list(if(flips = 1, line_id, NULL)) AS flipping"),
        )
        .withColumn("flips", F.expr(flips_after_reset))
        .drop("flipping")
    )
    file_window = Window.partitionBy("file").orderBy("start")
    preceding = file_window.rowsBetween(*_PRECEDING_ROWS)
    candidate_owner = F.expr("if(can_close OR NOT inside, range_id, NULL)")
    lines_before = F.coalesce(F.sum("lines").over(preceding), F.lit(0))
    return _with_quote_state(ranges_df, file_window, initial=F.lit(False)).select(
        *"file size_bytes start lines range_id first_misencoded can_open".split(),
        F.first("first_text", ignorenulls=True).over(file_window).alias("file_id"),
        (lines_before + 1 - F.col("range_id")).alias("shift"),
        F.col("inside").alias("continues"),
        F.last(candidate_owner, ignorenulls=True).over(preceding).alias("owner"),
        F.col("ends_inside").alias("runs_on"),
        F.last("ends_inside")
        .over(file_window.rowsBetween(*_ALL_ROWS))
        .alias("never_closed"),
    )


def _record_fragments(transitions_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the ``file_id``, ``line_no`` and ``record`` ID of each line in a multiline record.

    A record is identified by the ID of its first line or, if it spans ranges, by the bitwise
    complement of its first range's ID. Everything after an unclosed quote would form one record,
    so for such files only the first line of each record is returned.
    """
    lines_df = transitions_df.drop("line").join(
        ranges_df.where("continues OR can_open"), _RANGE_KEY
    )
    range_window = Window.partitionBy("range_id").orderBy("line_id")
    record_start = F.max(F.expr("if(inside, NULL, line_id)"))
    record_id = "nvl2(first_id, if(runs_on AND first_id = last_first_id, ~range_id, first_id), ~owner)"
    return (
        _with_quote_state(lines_df, range_window, initial=F.col("continues"))
        .where("ends_inside AND NOT inside OR inside AND NOT never_closed")
        .withColumn(
            "first_id",
            record_start.over(range_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(
            "last_first_id", record_start.over(range_window.rowsBetween(*_ALL_ROWS))
        )
        .selectExpr("file_id", _LINE_NO, f"{record_id} AS record")
    )


def _records(
    transitions_df: DataFrame, ranges_df: DataFrame, fragments_df: DataFrame
) -> DataFrame:
    """Parse lines into records with a ``line_no``, a ``width`` and ``header`` or ``fields`` values."""
    join_keys = ["file_id", "line_no"]
    lines_df = transitions_df.join(
        ranges_df.where("NOT never_closed"), _RANGE_KEY
    ).selectExpr("file_id", _LINE_NO, "line_id = file_id AS is_header", "line AS text")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    multiline_df = (
        null_safe_join(lines_df, fragments_df, join_keys)
        .groupBy("file_id", "record")
        .agg(
            F.min("line_no"),
            F.bool_or("is_header"),
            F.array_join(sorted_lines["text"], "\n"),
        )
        .drop("record")
    )
    record_text = F.expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return (
        null_safe_join(lines_df, fragments_df, join_keys, "left_anti")
        .where(r"text NOT IN ('', '\r')")
        .union(multiline_df)
        .withColumn("text", record_text)
        .withColumn("values", parse_fields(F.col("text")))
        .selectExpr(
            *join_keys,
            "size(values) AS width",
            "if(is_header, values, NULL) AS header",
            "if(is_header, NULL, values) AS fields",
        )
    )


def _summarize_ranges(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.groupBy("file", "size_bytes", "never_closed").agg(
        F.sum("lines").alias("lines"),
        F.max("file_id").alias("file_id"),
        F.expr("min(first_misencoded + shift) AS misencoded_line"),
    )


def _summarize_records(records_df: DataFrame) -> DataFrame:
    header = F.expr("get(collect_list(header), 0) AS header")
    return (
        records_df.groupBy("file_id", "width")
        .agg(header, F.count("*").alias("records"), F.min("line_no").alias("line_no"))
        .groupBy("file_id")
        .agg(
            header,
            F.expr("sum(records) - 1 AS row_count"),
            F.expr("min(line_no) AS header_line"),
            F.expr("min(if(header IS NULL, line_no, NULL)) AS uneven_line"),
        )
    )


def parse_csv_files(
    text_files: TextFiles, any_of: Sequence[str] | None = None
) -> CsvFiles:
    """Parse each file into records using its own header, and validate it as a whole.

    A file is unreadable if it ends inside quotes (``open_quote``), is not UTF-8
    (``bad_encoding``), has no header or none of the ``any_of`` columns (``no_header``), or has a
    record whose field count differs from the header's (``bad_record``). A byte-order mark and blank
    lines are ignored. Each file is read once, and the result is independent of range boundaries.
    """
    spark = text_files.lines.sparkSession
    with staging_area(spark) as stage, temporary_setting(spark, *_OPEN_COST):
        transitions_df = stage(_quote_transitions(text_files.lines))
        with temporary_setting(spark, *_SORT_FALLBACK_THRESHOLD):
            ranges_df = prepare_join_side(_byte_ranges(transitions_df))
        fragments_df = prepare_join_side(_record_fragments(transitions_df, ranges_df))
        records_df = staged(_records(transitions_df, ranges_df, fragments_df))
    # A bare carriage return in the header indicates a file with CR-only line endings.
    has_header = ~F.array_join("header", "").rlike(r"\r(?!\n)")
    if any_of is not None:
        has_header &= F.arrays_overlap("header", F.lit(list(any_of)))
    error_exprs = (
        F.when(
            F.expr(condition),
            F.struct(F.lit(reason).alias("reason"), F.col(line_col).alias("line_no")),
        )
        for reason, (condition, line_col) in _FILE_ERROR_CHECKS.items()
    )
    last_records_df = fragments_df.groupBy("file_id").agg(
        F.max("line_no").alias("unclosed_line")
    )
    files_df = (
        text_files.listing.join(_summarize_ranges(ranges_df), "file", "left")
        .join(_summarize_records(records_df), "file_id", "left")
        .join(last_records_df, "file_id", "left")
        .withColumn("has_header", has_header)
        .withColumn("flaw", F.coalesce(*error_exprs))
        .fillna(0, ["size_bytes", "lines", "row_count"])
        .select(
            "file", "size_bytes", "lines", "header", "row_count", "flaw.*", "file_id"
        )
    )
    with temporary_setting(spark, *_SORT_FALLBACK_THRESHOLD):
        files_df = materialize(files_df)
    return CsvFiles(
        files_df, records_df.dropna(subset="fields").drop("width", "header")
    )
