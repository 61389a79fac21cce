"""Export each published dataset as a single plain CSV file, for users without Spark."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.csv_text import format_csv_record
from markbook.functions.file_chunks import PENDING_SUFFIX
from markbook.functions.labels import ALL_TIME_DATASET, YEARLY_SUFFIX
from markbook.functions.numbers import INVALID_MARK
from markbook.plans import publishing
from markbook.plans.warehouse import Warehouse, save
from markbook.scaling.scratch import materialize
from markbook.schema import CLEANED_COLUMNS
from markbook.scope import ALL_TIME, SEASONS
from markbook.sources.cleaned_files import TYPED_COLUMNS, cast_cleaned_columns
from markbook.sources.csv_files import parse_csv_files
from markbook.sources.csv_format import format_typed_columns
from markbook.sources.datasets import read_datasets
from markbook.sources.folder import Folder
from markbook.sources.single_files import pending_files
from markbook.sources.text_files import find_text_files, relative_file_path

_TEXT_BYTES = " + ".join(
    f"bigint(nvl(octet_length({name}), 0))"
    for name in CLEANED_COLUMNS
    if name not in TYPED_COLUMNS
)
# Control totals let recipients verify that their CSV reader parsed the values correctly.
_CONTROL_TOTALS = {
    "junk_marks": f"count_if(mark_numeric = double('{INVALID_MARK}'))",
    "score_total": "sum(result_score)",
    "text_bytes": f"sum({_TEXT_BYTES})",
}
# xxhash64 skips nulls, so each value is followed by a null indicator.
_HASH_INPUTS = ", ".join(f"{name}, isnull({name})" for name in CLEANED_COLUMNS)
# Order-independent checksum of a multiset of rows. Collisions are possible but very unlikely.
_FINGERPRINT = f"sum(CAST(xxhash64({_HASH_INPUTS}) AS decimal(28, 0)))"


def _release_datasets(warehouse: Warehouse) -> dict[str, Folder]:
    """Return the yearly datasets, their combined dataset and the all-time one, keyed by path."""
    name_by_mode = {
        SEASONS: publishing.combined_name(warehouse),
        ALL_TIME: ALL_TIME_DATASET,
    }
    is_yearly = re.compile(f"-?[0-9]+{YEARLY_SUFFIX}").fullmatch
    return {
        f"{mode}/{name}": folder
        for mode in name_by_mode
        for name, folder in publishing.datasets_of(warehouse, mode).items()
        if name == name_by_mode[mode] or mode == SEASONS and is_yearly(name)
    }


def _verify_pending_files(pending: Folder, expected_rows: DataFrame) -> DataFrame:
    """Return metrics per pending file; raise unless each matches its path's ``expected_rows``."""
    spark = pending.spark
    parsed = parse_csv_files(find_text_files(spark, [pending], PENDING_SUFFIX))
    path = F.substring_index(relative_file_path(pending), PENDING_SUFFIX, 1)
    totals = (F.expr(total).alias(name) for name, total in _CONTROL_TOTALS.items())
    actual_by_path = cast_cleaned_columns(parsed, path=path).rows.groupBy("path")
    files = materialize(
        parsed.files.withColumn("path", path)
        .join(
            actual_by_path.agg(F.expr(_FINGERPRINT).alias("found"), *totals),
            "path",
            "left",
        )
        .join(
            expected_rows.groupBy("path").agg(F.expr(_FINGERPRINT).alias("wanted")),
            "path",
            "full",
        )
    )
    is_valid = F.expr("reason IS NULL AND found <=> wanted")
    if invalid_file := files.where(
        ~(is_valid & F.lit(CLEANED_COLUMNS).eqNullSafe(files.header))
    ).first():
        raise ValueError(
            f"{invalid_file.path} does not read back as its dataset; nothing is delivered"
        )
    metrics = "row_count", "lines - 1 AS line_count", *_CONTROL_TOTALS, "size_bytes"
    return files.fillna(0, list(_CONTROL_TOTALS)).selectExpr("path", *metrics)


def package_release(warehouse: Warehouse, destination: Folder) -> DataFrame:
    """Write each dataset, regardless of size, to one file with its standard name in ``destination``.

    Files get their final names only after all of them have been read back and verified against
    their datasets, and each atomically replaces any previous version. The source datasets are not
    modified. Returns per-file counts and control totals, also saved to ``reports/delivery``.
    """
    spark = warehouse.spark
    datasets = _release_datasets(warehouse)
    mode = F.when(F.col("file_name") == ALL_TIME_DATASET, ALL_TIME).otherwise(SEASONS)
    rows = read_datasets(spark, datasets.values())
    rows = rows.withColumn("path", F.concat_ws("/", mode, "file_name"))
    # An empty dataset still produces a header-only file.
    paths = F.explode(F.lit(list(datasets)).cast("array<string>"))
    lines = (
        format_typed_columns(rows)
        .select("path", format_csv_record(CLEANED_COLUMNS).alias("line"))
        .union(spark.range(1, numPartitions=1).select(paths, F.lit(None)))
        .withColumn("header", F.lit(",".join(CLEANED_COLUMNS)))
    )
    with pending_files(lines, destination) as pending:
        report = _verify_pending_files(pending, rows)
    return save(report, warehouse.reports / "delivery")
