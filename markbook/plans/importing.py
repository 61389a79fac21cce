"""Import a user's cleaned CSV files into the cleaned store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.numbers import null_if_missing
from markbook.plans.cleaning import import_cleaned
from markbook.plans.warehouse import Warehouse
from markbook.scaling.joins import null_safe_join
from markbook.schema import RAW_COLUMNS
from markbook.scope import EVERYTHING, Scope
from markbook.sources.cleaned_files import TYPED_COLUMNS
from markbook.sources.datasets import plain_sections, read_plain_tree
from markbook.sources.folder import Folder

_GROUP_KEY = ["mode", "list_year", "sex"]


def cell_summary(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count typed, missing and rejected cells per mode, year, sex and typed column."""
    stack_args = ", ".join(f"'{name}', {name}" for name in TYPED_COLUMNS)
    unpivot_expr = (
        f"stack({len(TYPED_COLUMNS)}, {stack_args}) AS (column_name, typed_cells)"
    )
    typed_counts = (
        rows.groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *(F.count(c).alias(c) for c in TYPED_COLUMNS),
        )
        .selectExpr(*_GROUP_KEY, "row_count", unpivot_expr)
    )
    join_key = [*_GROUP_KEY, "column_name"]
    rejected_counts = (
        rejected.withColumn("sex", null_if_missing(F.col("sex")))
        .groupBy(*join_key, "text")
        .count()
        .groupBy(*join_key)
        .agg(
            F.sum("count").alias("rejected"),
            F.sort_array(F.collect_list("text")).alias("texts"),
        )
    )
    return null_safe_join(typed_counts, rejected_counts, join_key, "left").selectExpr(
        *join_key,
        "row_count",
        "typed_cells",
        "row_count - typed_cells - nvl(rejected, 0) AS missing_cells",
        "nvl(rejected, 0) AS rejected_cells",
        "nvl(texts, array()) AS rejected_texts",
    )


def import_cleaned_files(
    warehouse: Warehouse, source_folder: Folder, scope: Scope = EVERYTHING
) -> DataFrame:
    """Overwrite the matching store sections with the files in ``seasons/<year>`` and ``all-time``.

    Years without a folder keep their rows, and the source files are not modified. Missing-value
    tokens become null in all raw columns. Unreadable files are reported in
    ``reports/damaged_files``. Cells that fail to cast are reported in ``reports/rejected_cells``,
    but their rows are kept. Returns the `cell_summary` of the imported rows.
    """
    import_scope = Scope(
        sections=frozenset(name for name, _ in plain_sections(source_folder, scope))
    )
    scan = read_plain_tree(source_folder, import_scope)
    rejected = warehouse.report_losses(scan)
    text_columns = {
        c: null_if_missing(F.col(c)) for c in RAW_COLUMNS if c not in TYPED_COLUMNS
    }
    import_cleaned(warehouse, scan.rows.withColumns(text_columns), import_scope)
    return cell_summary(warehouse.cleaned.read(import_scope), rejected)
