"""Validate, parse and clean uploaded folders of raw CSV lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.csv_text import (
    ends_inside_quotes,
    field_value,
    split_fields,
    split_records,
)
from markbook.functions.disciplines import BUILT_IN_ALIASES, normalize_discipline
from markbook.operators.cleaning import clean, with_event
from markbook.scaling.joins import join_summary
from markbook.schema import CLEANED_COLUMNS, RAW_COLUMNS
from markbook.scope import ALL_TIME, SEASONS

PATH_KEY = ["mode", "list_year", "path_sex", "path_type", "path_discipline"]
FILE_GROUP = ["mode", "list_year", "path_sex", "path_type", "group_discipline"]

# seasons/{year}/{sex}/{year}_{type}_{discipline}_{age}.csv (the file name's year is ignored) and
# all-time/{sex}/{type}_{discipline}_{age}.csv. Each pattern captures year, sex, type and discipline.
_LIST_NAME = r"([^/_]*)_([^/]*)_[^/_]*\.csv\z"
_LIST_PATHS = {
    SEASONS: rf"^seasons/([0-9]{{1,9}})/(male|female)/[^/_]*_{_LIST_NAME}",
    ALL_TIME: rf"^all-time/()([^/]+)/{_LIST_NAME}",
}


def with_path_key(files: DataFrame) -> DataFrame:
    """Parse paths into ``PATH_KEY``. ``mode`` is the top folder; the rest are null for invalid paths."""
    pattern = F.when(F.expr(f"mode = '{SEASONS}'"), _LIST_PATHS[SEASONS]).otherwise(
        _LIST_PATHS[ALL_TIME]
    )
    year, sex, event_type, discipline = (
        F.get(F.regexp_extract_all("path", pattern, group), 0) for group in (1, 2, 3, 4)
    )
    return files.withColumn("mode", F.substring_index("path", "/", 1)).withColumns(
        {
            "list_year": F.nullif(year, F.lit("")).cast("int"),
            "path_sex": sex,
            "path_type": event_type,
            "path_discipline": discipline,
        }
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``header``, ``records`` (fields still quoted) and size metrics.

    ``status`` is ``empty``, ``open_quote``, ``long_row`` or ``ok``.
    """
    status = (
        F.when(F.expr("header IS NULL"), "empty")
        .when(ends_inside_quotes(F.expr("try_element_at(lines, -1)")), "open_quote")
        .when(
            F.expr("exists(records, fields -> size(fields) > size(header))"), "long_row"
        )
        .otherwise("ok")
    )
    return (
        files.withColumn("lines", split_records(F.col("content")))
        .withColumns(
            {
                "header": F.transform(
                    split_fields(F.expr("get(lines, 0)")), field_value
                ),
                "records": F.transform(
                    F.expr("slice(lines, 2, size(lines))"), split_fields
                ),
                "size_bytes": F.octet_length("content").cast("bigint"),
                "line_count": F.expr(
                    r"CAST(regexp_count(content, '\n') AS bigint) - 1"
                ),
            }
        )
        .withColumn("status", status)
        .drop("content", "lines")
    )


def parse_lists(files: DataFrame) -> DataFrame:
    """Add the path key and run `parse_files`. Invalid list paths get the status ``bad_path``."""
    has_valid_path = F.expr("path_sex IS NOT NULL")
    keyed_files = with_path_key(files).withColumn(
        "content", F.when(has_valid_path, F.col("content"))
    )
    status = F.when(has_valid_path, F.col("status")).otherwise("bad_path")
    return parse_files(keyed_files).withColumn("status", status)


def file_checks(parsed: DataFrame) -> DataFrame:
    """Return each file's validation status, with content statistics for readable files."""
    short_rows_expr = "size(filter(records, fields -> size(fields) < size(header)))"
    return parsed.selectExpr(
        "file_id",
        "path",
        "status",
        "if(status = 'ok', bigint(size(records)), NULL) AS row_count",
        f"if(status = 'ok', bigint({short_rows_expr}), NULL) AS short_rows",
        "if(status = 'ok', array_position(header, 'mark') > 0, NULL) AS has_mark",
        "size_bytes",
        "line_count",
    )


def unreadable_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason in ``status``."""
    return checked_files.where("status != 'ok'").select("file_id", "path", "status")


def file_rows(parsed: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Explode readable files into ``file_id``, ``row_no``, ``extra_columns`` and the 14 raw columns.

    Columns are matched by header name. Missing columns and empty or missing fields are null.
    """
    indices_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in RAW_COLUMNS
    )
    valid_records = "if(status = 'ok', records, NULL)"
    values = F.transform(
        F.expr("transform(places, place -> get(fields, place))"), field_value
    )
    column_exprs = (
        f"values[{index}] AS {name}" for index, name in enumerate(RAW_COLUMNS)
    )
    return (
        parsed.withColumn("places", F.expr(f"array({indices_sql})"))
        .selectExpr(
            "file_id",
            *extra_columns,
            "places",
            f"posexplode({valid_records}) AS (record_no, fields)",
        )
        .withColumn("values", values)
        .selectExpr("file_id", "record_no + 1 AS row_no", *extra_columns, *column_exprs)
    )


def _with_group(parsed: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    discipline = normalize_discipline(F.col("path_discipline"), aliases)
    return parsed.where("status = 'ok'").withColumn("group_discipline", discipline)


def file_groups(
    parsed: DataFrame, aliases: Mapping[str, str] = BUILT_IN_ALIASES
) -> DataFrame:
    """Count files per path-derived discipline group and flag whether it has mark and venue columns."""
    return (
        _with_group(parsed, aliases)
        .groupBy(*FILE_GROUP)
        .agg(
            F.count("*").alias("files"),
            F.expr("bool_or(array_position(header, 'mark') > 0) AS has_mark"),
            F.expr("bool_or(array_position(header, 'venue') > 0) AS has_venue"),
        )
    )


def clean_lists(
    parsed: DataFrame,
    countries: DataFrame | None,
    aliases: Mapping[str, str] = BUILT_IN_ALIASES,
) -> DataFrame:
    """Clean the rows of uploaded lists, deriving the event from the path rather than the row.

    Groups with no mark column are dropped. In groups with no venue column, ``venue_country`` is
    null rather than ``Unknown``.
    """
    groups = file_groups(parsed, aliases).where("has_mark")
    valid_files = join_summary(_with_group(parsed, aliases), groups, FILE_GROUP)
    return (
        clean(file_rows(valid_files, [*PATH_KEY, "has_venue"]), countries, aliases)
        .transform(with_event, aliases, "path_discipline", "path_type")
        .withColumn("venue_country", F.expr("if(has_venue, venue_country, NULL)"))
        .select(
            "file_id",
            "row_no",
            "mode",
            "list_year",
            "path_sex",
            "path_type",
            *CLEANED_COLUMNS,
        )
    )


def path_mismatches(parsed: DataFrame) -> DataFrame:
    """Return the files in which any row's sex, type or discipline does not match the path."""
    compared_columns = ("sex", "type", "discipline")
    count_exprs = (
        f"count_if(NOT {name} <=> path_{name}) AS {name}_mismatches"
        for name in compared_columns
    )
    return (
        file_rows(parsed, ["path", *PATH_KEY])
        .groupBy("file_id", "path")
        .agg(F.count("*").alias("row_count"), *map(F.expr, count_exprs))
        .where(" OR ".join(f"{name}_mismatches > 0" for name in compared_columns))
    )
