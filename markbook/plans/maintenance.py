"""Warehouse maintenance jobs: reload a season, or apply edited aliases or countries.

Each job returns a change report, based on state captured before the store is modified.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.disciplines import normalize_discipline
from markbook.operators.cleaning import (
    country_codes,
    with_countries,
    with_country,
    with_event,
)
from markbook.operators.extraction import extract
from markbook.plans.warehouse import Warehouse
from markbook.scaling.evaluation import filter_computed
from markbook.scaling.joins import null_safe_join
from markbook.scaling.scratch import materialize
from markbook.schema import ORIGIN_COLUMNS
from markbook.scope import SEASONS, Scope


def reset_season(warehouse: Warehouse, pages: DataFrame, year: int) -> DataFrame:
    """Reopen a season and rebuild its raw lists from ``pages`` only.

    Unlike a refresh, this deletes lists that have no complete fetch. The season is reopened first
    so that an interrupted run cannot leave it purged but still registered as finished.
    """

    def count_raw_rows(alias: str) -> DataFrame:
        return (
            warehouse.raw.read().groupBy(*ORIGIN_COLUMNS).agg(F.count("*").alias(alias))
        )

    season = Scope(SEASONS, year)
    warehouse.raw.recover()
    counts_before = materialize(count_raw_rows("rows_before"))
    warehouse.backfill_queue.clear(season)
    warehouse.finished_seasons.reopen(year)
    warehouse.raw.overwrite(extract(season.restrict(pages)), season)
    counts = null_safe_join(
        counts_before, count_raw_rows("rows_after"), ORIGIN_COLUMNS, "full"
    )
    return _with_registered(counts.fillna(0, ["rows_before", "rows_after"]), warehouse)


def _with_registered(origins: DataFrame, warehouse: Warehouse) -> DataFrame:
    finished = warehouse.finished_seasons.read()
    finished_globally = finished.where("source_id IS NULL").selectExpr(
        "list_year", "true AS for_all"
    )
    finished_by_source = finished.withColumn("for_source", F.lit(True))
    return (
        origins.join(finished_globally, "list_year", "left")
        .join(finished_by_source, ["source_id", "list_year"], "left")
        .selectExpr(
            *origins.columns,
            f"mode = '{SEASONS}' AND coalesce(for_all, for_source, false) AS registered",
        )
    )


def regroup(warehouse: Warehouse, aliases: Mapping[str, str]) -> DataFrame:
    """Reassign cleaned rows to discipline groups according to ``aliases``."""
    changes = materialize(
        warehouse.cleaned.read()
        .withColumnRenamed("normalized_discipline", "old_discipline")
        .groupBy("mode", "list_year", "sex", "type", "discipline", "old_discipline")
        .count()
        .withColumn(
            "new_discipline", normalize_discipline(F.col("discipline"), aliases)
        )
        .transform(filter_computed, F.expr("old_discipline != new_discipline"))
    )
    warehouse.cleaned.update(changes, lambda df: with_event(df, aliases))
    return changes.withColumn("row_count", F.col("count")).drop("count")


def relabel_countries(warehouse: Warehouse, countries: DataFrame) -> DataFrame:
    """Recompute both country columns of the cleaned store from an edited registry."""
    label_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            code.alias("code"),
            F.col(name).alias("old_label"),
        )
        for name, code in country_codes().items()
    ]
    change_key = ["mode", "list_year", "column_name", "code", "old_label"]
    changes = materialize(
        warehouse.cleaned.read()
        .select("mode", "list_year", "type", F.inline(F.array(*label_structs)))
        .groupBy(*change_key, "type")
        .count()
        .transform(with_country, countries, "new_label", F.col("code"))
        .where("old_label != new_label")
    )
    warehouse.cleaned.update(changes, lambda df: with_countries(df, countries))
    return changes.groupBy(*change_key, "new_label").agg(
        F.sum("count").alias("row_count")
    )
