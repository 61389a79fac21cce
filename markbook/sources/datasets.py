"""Read and write published CSV datasets.

A dataset is a ``dataset=<name>`` folder of part files, each with a header, so it can be read and
written in parallel and one job can publish any number of datasets. A plain CSV file with a
standard dataset name is also read as a dataset.
"""

import logging
import re
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.disciplines import mark_sort_key
from markbook.scaling.partitioning import range_partition_and_sort
from markbook.schema import BIGINT, CLEANED_COLUMNS, build_schema
from markbook.scope import ALL_TIME, SEASONS, Scope
from markbook.sources.cleaned_files import (
    ValidatedScan,
    empty_cleaned_scan,
    scan_cleaned_csv,
)
from markbook.sources.csv_files import parse_csv_files, require_no_skipped_files
from markbook.sources.csv_format import (
    GZIP_OPTIONS,
    WRITE_OPTIONS,
    format_typed_columns,
    parse_typed_columns,
    scan_csv,
)
from markbook.sources.folder import Folder
from markbook.sources.stored_names import record_true_names, storable
from markbook.sources.tables import empty_dataframe
from markbook.sources.text_files import (
    find_text_files,
    relative_file_path,
    percent_decode,
)

log = logging.getLogger(__name__)

_PREFIX = "dataset="
_TOMBSTONE_MARKER = "_WITHDRAWN"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_TREE_FOLDERS = ["mode", "list_year"]


def dataset_folder(parent: Folder, name: str) -> Folder:
    """Return the folder of the dataset with this standard name."""
    return parent / f"{_PREFIX}{name}"


def find_datasets(*folders: Folder) -> dict[str, Folder]:
    """Map each dataset directly under the folders to its location, excluding soft-deleted ones.

    For duplicate names, part-file folders take precedence over plain files, then the first is used.
    """
    entries = [(name, folder) for folder in folders for name in folder.names()]
    datasets: dict[str, Folder] = {}
    for entry, folder in sorted(
        entries, key=lambda pair: not pair[0].startswith(_PREFIX)
    ):
        name = (
            unquote(entry.removeprefix(_PREFIX)) if entry.startswith(_PREFIX) else entry
        )
        if name in datasets:
            log.warning(
                "%s is passed over for %s", (folder / entry).path, datasets[name].path
            )
        elif name.endswith(".csv"):
            datasets[name] = folder / entry
    return {
        name: location
        for name, location in datasets.items()
        if not _is_soft_deleted(location)
    }


def has_part_files(location: Folder) -> bool:
    """Return whether the location is a published dataset folder rather than a plain file."""
    return location.name.startswith(_PREFIX)


def _is_soft_deleted(location: Folder) -> bool:
    return has_part_files(location) and (location / _TOMBSTONE_MARKER).exists()


def soft_delete_dataset(folder: Folder, name: str) -> None:
    """Truncate a dataset and add a tombstone that hides it until it is published again."""
    location = dataset_folder(folder, name)
    empty_dataframe(folder.spark, build_schema(CLEANED_COLUMNS)).write.csv(
        location.path, mode="overwrite"
    )
    location.add_file(_TOMBSTONE_MARKER)


def save_partitioned(
    df: DataFrame,
    folder: Folder,
    partition_columns: Sequence[str],
    keep_others: bool,
    gzip: bool = False,
) -> None:
    """Write a DataFrame as CSV partitioned by ``partition_columns``, without shuffling it.

    Partitions that receive rows are overwritten. The others are preserved if ``keep_others`` is set.
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    options = WRITE_OPTIONS | GZIP_OPTIONS if gzip else WRITE_OPTIONS
    writer = df.write.options(**options).partitionBy(*partition_columns)
    writer.option("partitionOverwriteMode", overwrite_mode).csv(
        folder.path, mode="overwrite"
    )


def write_datasets(
    df: DataFrame, folder: Folder, name_col: Column, gzip: bool = False
) -> None:
    """Write each row to the dataset named by ``name_col``, leaving other datasets unchanged.

    There are few such datasets, so each task writes its own part files without a shuffle.
    """
    output_df = df.select(*CLEANED_COLUMNS, name_col.alias("dataset"))
    save_partitioned(
        format_typed_columns(output_df),
        folder,
        ["dataset"],
        keep_others=True,
        gzip=gzip,
    )


def track_written_datasets(write: Callable[[], None], folder: Folder) -> list[Folder]:
    """Call ``write`` and return the dataset locations it created or overwrote in ``folder``."""
    sample_parts = {name: (folder / name).any_part() for name in folder.names(_PREFIX)}
    write()
    unchanged = {name for name, part in sample_parts.items() if part and part.exists()}
    return [folder / name for name in folder.names(_PREFIX) if name not in unchanged]


def dataset_of_file() -> Column:
    """Extract the dataset name from the ``file`` path of a plain file or part file."""
    pattern = rf"/(?:{_PREFIX}([^/]*)(?:/batch=[0-9]+)?/[^/]*|([^/]*))\z"
    return percent_decode(
        F.concat(*(F.regexp_extract("file", pattern, group) for group in (1, 2)))
    )


def validate_datasets(
    spark: SparkSession, locations: Collection[Folder]
) -> ValidatedScan:
    """Read datasets from any source with `scan_cleaned_csv`, adding a ``dataset`` name column."""
    if not locations:
        return empty_cleaned_scan(spark, "dataset")
    return scan_cleaned_csv(
        find_text_files(spark, [*locations], ".csv"), dataset=dataset_of_file()
    )


def scan_datasets(spark: SparkSession, locations: Collection[Folder]) -> DataFrame:
    """Read the 21 cleaned columns of the given datasets as strings, plus the ``dataset`` name."""
    df = empty_dataframe(spark, build_schema([*CLEANED_COLUMNS, "dataset"]))
    if folders := [location.path for location in locations if has_part_files(location)]:
        name_expr = f"substring_index(substring_index(_metadata.file_path, '/{_PREFIX}', -1), '/', 1)"
        parts_df = scan_csv(spark, folders, CLEANED_COLUMNS, recursiveFileLookup="true")
        df = parts_df.withColumn("dataset", F.expr(name_expr))
    if plain_files := [
        location for location in locations if not has_part_files(location)
    ]:
        scan = validate_datasets(spark, plain_files)
        require_no_skipped_files(scan.skipped)
        df = df.unionByName(format_typed_columns(scan.rows))
    return df


def read_datasets(spark: SparkSession, locations: Collection[Folder]) -> DataFrame:
    """Read the given datasets as ``file_name`` plus the 21 typed columns."""
    typed_df = parse_typed_columns(scan_datasets(spark, locations))
    return typed_df.selectExpr("dataset AS file_name", *CLEANED_COLUMNS)


def with_list_year(yearly_df: DataFrame) -> DataFrame:
    """Add a ``list_year`` column parsed from the ``file_name`` prefix."""
    year_expr = "try_cast(substring_index(file_name, '_', 1) AS int) AS list_year"
    return yearly_df.selectExpr("file_name", year_expr, *CLEANED_COLUMNS)


def write_header_only(location: Folder, columns: Sequence[str]) -> None:
    """Write an empty dataset containing only a header."""
    writer = empty_dataframe(location.spark, build_schema(columns)).write.options(
        **WRITE_OPTIONS
    )
    writer.csv(location.path, mode="overwrite")


def write_cleaned_groups(df: DataFrame, folder: Folder, name_col: Column) -> None:
    """Write one dataset per value of ``name_col``, sorted best mark first across its part files."""
    output_df = df.select(*CLEANED_COLUMNS, storable(name_col).alias("dataset"))
    # File count dominates the cost, so use more, smaller tasks than usual to balance the load.
    sorted_df = range_partition_and_sort(
        output_df, ["dataset"], mark_sort_key(), tasks_per_core=4
    )
    save_partitioned(
        format_typed_columns(sorted_df), folder, ["dataset"], keep_others=True
    )
    names_df = df.select(name_col.alias("name")).withColumn(
        "stored", storable(F.col("name"))
    )
    if names_df.where("stored != name").count():
        record_true_names(names_df, folder)


def write_cleaned_tree(df: DataFrame, folder: Folder) -> None:
    """Export cleaned rows partitioned by mode and list year, with ages formatted like ``22.0``."""
    output_df = df.select(*CLEANED_COLUMNS, *_TREE_FOLDERS)
    output_df = output_df.withColumn(
        "age_at_event", F.col("age_at_event").cast("double")
    )
    save_partitioned(
        format_typed_columns(output_df), folder, _TREE_FOLDERS, keep_others=True
    )


def read_cleaned_tree(folder: Folder) -> ValidatedScan:
    """Load a directory tree of cleaned CSV files as typed rows, skipping corrupt files entirely.

    Supports both the partitioned layout of `write_cleaned_tree` and plain ``seasons/<year>`` and
    ``all-time`` folders.
    """

    def extract_partition_value(pattern: str) -> Column:
        value = F.regexp_extract(relative_file_path(folder), pattern, 1)
        return F.when(~value.isin("", _NULL_FOLDER), percent_decode(value))

    mode = extract_partition_value(f"^(?:mode=|(?={SEASONS}/|{ALL_TIME}/))([^/]*)/")
    list_year = extract_partition_value(
        f"^(?:mode=[^/]*/list_year=|{SEASONS}/)([^/]*)/"
    ).try_cast("int")
    files = find_text_files(folder.spark, [folder], ".csv")
    return scan_cleaned_csv(files, mode=mode, list_year=list_year)


def plain_sections(folder: Folder, scope: Scope) -> list[tuple[str, Folder]]:
    """Return (section, folder) pairs for the ``all-time`` and ``seasons/<year>`` folders in scope."""
    years = (
        name
        for name in (folder / SEASONS).names()
        if re.fullmatch("-?[0-9]{1,9}", name)
    )
    seasons = ((f"{SEASONS}-{int(year)}", folder / SEASONS / year) for year in years)
    sections = [(ALL_TIME, folder / ALL_TIME), *seasons]
    return [
        (name, location)
        for name, location in sections
        if scope.covers(name) and location.exists()
    ]


def read_plain_tree(folder: Folder, scope: Scope) -> ValidatedScan:
    """Load every in-scope ``.csv`` file directly under ``seasons/<year>`` or ``all-time``.

    Columns missing from a file are null. Other files and folders are not opened.
    """
    path = relative_file_path(folder)
    files = find_text_files(
        folder.spark,
        [location for _, location in plain_sections(folder, scope)],
        ".csv",
    )
    return scan_cleaned_csv(
        files.where(path.rlike(rf"^({SEASONS}/[^/]*|{ALL_TIME})/[^/]*\z")),
        mode=F.substring_index(path, "/", 1),
        list_year=F.regexp_extract(path, f"^{SEASONS}/([^/]*)/", 1).try_cast("int"),
    )


def _part_file_stats(spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
    # Read the header as a record so that empty datasets still appear in the result.
    records_df = scan_csv(
        spark,
        [folder.path for folder in folders],
        ["first_field"],
        header="false",
        mode="PERMISSIVE",
        columnPruning="true",
        recursiveFileLookup="true",
        pathGlobFilter="*.{csv,csv.gz}",
    )
    return (
        records_df.selectExpr(
            "_metadata.file_path AS file", "_metadata.file_size AS size_bytes"
        )
        .groupBy("file", "size_bytes")
        .agg(F.expr("count(*) - 1 AS row_count"))
    )


def _was_published(location: Folder) -> bool:
    """Return whether this is a published dataset or splits folder, not another tool's output."""
    return not location.is_file() and (
        has_part_files(location) or location.has_match("*/folder=*")
    )


def stored_file_stats(root: Folder, subpaths: Sequence[str]) -> DataFrame:
    """Compute statistics for the CSV files at or under ``subpaths``, relative to ``root``.

    Returns ``path``, ``size_bytes`` and ``row_count`` per file. ``path`` is the logical path of the
    file's dataset, without storage-only folders and prefixes. Plain files may have any size, name
    and depth, and have a row count of zero if they end inside quotes.
    """
    spark = root.spark
    metric_types = {"size_bytes": BIGINT, "row_count": BIGINT}
    locations = [root / name for name in subpaths if (root / name).exists()]
    stats_df = empty_dataframe(
        spark, build_schema(["file", *metric_types], **metric_types)
    )
    if plain_locations := [
        location for location in locations if not _was_published(location)
    ]:
        parsed = parse_csv_files(find_text_files(spark, plain_locations, ".csv"))
        stats_df = parsed.files.where("size_bytes > 0").select(*stats_df.columns)
    if folders := [
        location for location in locations if location not in plain_locations
    ]:
        stats_df = stats_df.union(_part_file_stats(spark, folders))
    storage_pattern = (
        r"(/batch=[0-9]+)?/part-[^/]*\z|splits/\w+/(?=folder=)|(?<=/)(folder|dataset)="
    )
    path = percent_decode(
        F.regexp_replace(relative_file_path(root), storage_pattern, "")
    )
    return stats_df.select(path.alias("path"), *metric_types)
