"""CSV I/O for raw lists: export one file per list and ingest folders of uploaded files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.csv_text import format_csv_record
from markbook.functions.labels import render_template, list_file_name, list_folder
from markbook.scaling.evaluation import compile_apart
from markbook.scaling.joins import SaltedTable, join_summary
from markbook.scaling.scratch import materialize
from markbook.schema import CATALOG_KEY, LIST_KEY, ORIGIN_COLUMNS, RAW_COLUMNS
from markbook.scope import ALL_TIME, SEASONS
from markbook.sources.csv_files import parse_csv_files, require_no_skipped_files
from markbook.sources.folder import Folder
from markbook.sources.single_files import write_files
from markbook.sources.stored_names import DIGEST_PREFIX, digested
from markbook.sources.text_files import (
    find_whole_files,
    relative_file_path,
    visible_text_files,
)

# Matches the path of an exported list. Capture groups: mode and year, sex, file name.
_EXPORTED_LIST = (
    rf"^(?:source_id=[^/]*/)?(?:list_year=[^/]*/)?({SEASONS}/[^/]*/|{ALL_TIME}/)"
    rf"(?:{DIGEST_PREFIX})?([^/]*/)(?:{DIGEST_PREFIX})?([^/]*)\z"
)


def has_complete_list_key() -> Column:
    """Return whether a raw row has all the key values needed to identify its list."""
    has_valid_origin = (
        f"(mode = '{ALL_TIME}' OR mode = '{SEASONS}' AND list_year IS NOT NULL)"
    )
    return F.expr(
        " AND ".join(
            [has_valid_origin, *(f"{name} IS NOT NULL" for name in CATALOG_KEY)]
        )
    )


def _storage_name(name: Column, *source_columns: str) -> Column:
    """Return ``name``, prefixed with a digest if it could collide or is not path-safe."""
    safe_pattern = r"r'^[a-z0-9][a-z0-9.-]{0,59}\z'"
    is_safe = F.expr(
        " AND ".join(f"{column} RLIKE {safe_pattern}" for column in source_columns)
    )
    return F.when(is_safe, name).otherwise(
        digested(name, F.to_json(F.array(*source_columns)))
    )


def write_raw_lists(raw_df: DataFrame, folder: Folder) -> None:
    """Export each list as one CSV file of the 14 raw columns, overwriting only that list.

    Each source gets a ``source_id=<id>`` folder with the same layout as an upload. An all-time list
    with a year is treated as a separate list and nested under an extra ``list_year=<year>`` folder.
    """
    path = render_template(
        "source_id={source}/{year}{folder}/{name}",
        year=F.concat_ws(
            "",
            F.when(
                F.col("mode") == ALL_TIME, render_template("list_year={list_year}/")
            ),
        ),
        source=F.concat_ws("", "source_id"),
        folder=list_folder(sex=_storage_name(F.col("sex"), "sex")),
        name=_storage_name(list_file_name(), "type", "discipline", "age_cat"),
    )
    valid_df = raw_df.where(has_complete_list_key())
    counts_df = valid_df.groupBy(*LIST_KEY).agg(F.count("*").alias("row_count"))
    lists_df = materialize(counts_df.withColumn("path", path))
    joined_df = join_summary(
        valid_df.select(*ORIGIN_COLUMNS, *RAW_COLUMNS),
        lists_df,
        LIST_KEY,
        has_counts=True,
    )
    lines_df = compile_apart(joined_df).select(
        "path", format_csv_record(RAW_COLUMNS).alias("line")
    )
    clustered_df = SaltedTable(lines_df, ["path"], counts=lists_df).clustered()
    write_files(clustered_df.withColumn("header", F.lit(",".join(RAW_COLUMNS))), folder)


def read_raw_lists(folder: Folder) -> DataFrame:
    """Read exported lists back into the raw table. A malformed file fails the job."""
    parsed = parse_csv_files(
        visible_text_files(folder.spark, [folder], ".csv"), any_of=RAW_COLUMNS
    )
    require_no_skipped_files(parsed.skipped())
    path = relative_file_path(folder)
    year = F.regexp_extract(
        path, f"^(?:source_id=[^/]*/)?(?:list_year=|{SEASONS}/)([^/]*)", 1
    )
    return parsed.rows(
        RAW_COLUMNS,
        source_id=F.regexp_extract(path, "^source_id=([^/]*)", 1).try_cast("bigint"),
        mode=F.substring_index(F.regexp_extract(path, _EXPORTED_LIST, 1), "/", 1),
        list_year=year.try_cast("int"),
    )


def read_upload(folder: Folder, upload_id: int = 0) -> DataFrame:
    """Read a folder of raw CSV lists as rows of the ``raw_files`` table.

    Every ``.csv`` file is included, even hidden ones. If the folder was written by
    `write_raw_lists`, export-specific folders and digest prefixes are stripped from the paths.
    """
    path = relative_file_path(folder)
    upload_id_col = F.lit(upload_id).cast("bigint")
    return find_whole_files(folder, ".csv").select(
        F.xxhash64(upload_id_col, path).alias("file_id"),
        upload_id_col.alias("upload_id"),
        F.regexp_replace(path, _EXPORTED_LIST, "$1$2$3").alias("path"),
        F.expr("convert_timezone('UTC', modificationTime) AS modified_at"),
        F.expr("make_valid_utf8(CAST(content AS string)) AS content"),
    )
