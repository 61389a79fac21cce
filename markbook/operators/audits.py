"""Data quality checks for lists that are dirty, inconsistent or out of sync with the config."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.disciplines import mark_sort_key
from markbook.functions.numbers import is_finite, printed_rank
from markbook.operators.cleaning import (
    UNKNOWN_COUNTRY,
    country_codes,
    derive_columns,
    nullify_missing_tokens,
    cast_columns,
)
from markbook.scaling.evaluation import filter_computed
from markbook.scaling.joins import null_safe_join
from markbook.scaling.ranking import with_group_rank
from markbook.scaling.scratch import materialize
from markbook.schema import CLEANED_COLUMNS, LIST_KEY, ORIGIN_COLUMNS, RAW_COLUMNS

PLAUSIBLE_AGE = "age_at_event BETWEEN 10 AND 100"

# Exclusive upper age limit for each junior category.
AGE_LIMITS = {"u18": 18, "u20": 20}

_QUALITY_CHECKS = {
    "missing_marks": "mark_numeric IS NULL",
    "junk_marks": "mark_numeric = double('inf')",
    "missing_dates": "NOT date_given",
    "bad_dates": "date_given AND date IS NULL",
    "missing_dobs": "NOT dob_given",
    "bad_dobs": "dob_given AND dob IS NULL",
    "unknown_nationalities": f"nat_full = '{UNKNOWN_COUNTRY}'",
    "unknown_venues": f"venue_country = '{UNKNOWN_COUNTRY}'",
    "off_season": "season != list_year",
}


def quality_report(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Count duplicate rows and quality check failures per source, mode and list year."""
    presence_flags = {
        "date_given": F.isnotnull("date"),
        "dob_given": F.isnotnull("dob"),
    }
    cleaned = derive_columns(cast_columns(raw).withColumns(presence_flags), countries)
    return (
        cleaned.groupBy(*ORIGIN_COLUMNS, *CLEANED_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _QUALITY_CHECKS.items()
            ),
        )
        .groupBy(*ORIGIN_COLUMNS)
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            *(F.sum(name).alias(name) for name in _QUALITY_CHECKS),
        )
    )


def unknown_country_codes(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Return nationality and venue codes missing from the registry, with affected row counts.

    ``case_mismatch`` flags codes whose registry entry would match if it were lowercased.
    """
    codes = country_codes()
    observed_codes = (
        nullify_missing_tokens(raw)
        .select(
            "competitor",
            codes["nat_full"].alias("own"),
            codes["venue_country"].alias("host"),
        )
        .selectExpr(
            "stack(2, own, true, competitor, host, false, NULL) AS (code, is_own, name)"
        )
        .dropna(subset="code")
    )
    lowercase_codes = countries.selectExpr(
        "lower(code) AS code", "true AS case_mismatch"
    ).distinct()
    return (
        observed_codes.join(countries, "code", "left_anti")
        .groupBy("code")
        .agg(
            F.expr("count_if(is_own) AS nationality_rows"),
            F.expr("count_if(NOT is_own) AS venue_rows"),
            F.count_distinct("name").alias("competitors"),
        )
        .join(lowercase_codes, "code", "left")
        .fillna({"case_mismatch": False})
    )


def rank_mismatches(cleaned: DataFrame) -> DataFrame:
    """Compare each list's published ranks with ranks computed from marks to detect missing rows."""
    parsed_df = cleaned.withColumn("printed", printed_rank(F.col("rank")))
    usable_df = filter_computed(
        parsed_df, F.isnotnull("printed") & is_finite(F.col("mark_numeric"))
    )
    deduped_df = materialize(
        usable_df.select(
            *ORIGIN_COLUMNS, *RAW_COLUMNS, "printed", mark_sort_key().alias("merit")
        )
        .distinct()
        .select(*LIST_KEY, "printed", "merit")
    )
    return (
        with_group_rank(deduped_df, LIST_KEY, F.col("merit"), "computed")
        .groupBy(*LIST_KEY)
        .agg(
            F.count("*").alias("ranked_rows"),
            F.max("printed").alias("last_rank"),
            F.expr("count_if(printed != computed) AS mismatches"),
            F.expr("min(if(printed != computed, printed, NULL)) AS first_mismatch"),
        )
    )


def age_problems(cleaned: DataFrame) -> DataFrame:
    """Return competitors whose age is ``implausible``, or ``over_age`` for their junior list."""
    is_over_age = " OR ".join(
        f"age_cat = '{category}' AND age_at_event >= {limit}"
        for category, limit in AGE_LIMITS.items()
    )
    problem = F.when(~F.expr(PLAUSIBLE_AGE), "implausible").when(
        F.expr(is_over_age), "over_age"
    )
    return (
        filter_computed(cleaned.withColumn("problem", problem), F.isnotnull("problem"))
        .groupBy("competitor", "dob", "sex", "age_cat", "problem")
        .agg(
            F.count("*").alias("row_count"),
            F.min("age_at_event").alias("min_age"),
            F.max("age_at_event").alias("max_age"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def reconcile_all_time(cleaned: DataFrame) -> DataFrame:
    """Reconcile each result in a source's all-time lists against the season lists.

    ``status`` is ``found`` (same source), ``other_source`` (only in another source), ``missing``
    (although the source covers that event and year) or ``not_covered`` (no such season list).
    """
    result_key = ["competitor", "sex", "normalized_discipline", "date", "mark_numeric"]
    source_result_key = ["source_id", *result_key]
    coverage_key = ["source_id", "sex", "normalized_discipline", "list_year"]
    is_usable = (
        F.isnotnull("competitor")
        & F.isnotnull("date")
        & is_finite(F.col("mark_numeric"))
    )
    df = materialize(
        filter_computed(
            cleaned.select("mode", "list_year", *source_result_key), is_usable
        )
    )
    seasons_df = df.where("mode = 'seasons'")

    presence_df = df.groupBy(*source_result_key).agg(
        F.expr("bool_or(mode = 'all-time') AS on_all_time"),
        F.expr("bool_or(mode = 'seasons') AS here"),
    )
    any_source_df = seasons_df.selectExpr(*result_key, "true AS anywhere").distinct()
    coverage_df = seasons_df.selectExpr(*coverage_key, "true AS covered").distinct()
    all_time_df = presence_df.where("on_all_time").withColumn(
        "list_year", F.year("date")
    )
    return null_safe_join(
        null_safe_join(all_time_df, any_source_df, result_key, "left"),
        coverage_df,
        coverage_key,
        "left",
    ).selectExpr(
        *source_result_key,
        """CASE WHEN here THEN 'found'
                WHEN anywhere THEN 'other_source'
                WHEN covered THEN 'missing'
                ELSE 'not_covered' END AS status""",
    )


def catalog_impact(
    raw: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame
) -> DataFrame:
    """Compare two catalogs and count the stored lists and rows for each entry."""
    catalog_key = ["sex", "age_cat", "discipline", "type"]
    return (
        raw.groupBy(*LIST_KEY)
        .agg(F.count("*").alias("list_rows"))
        .unionByName(
            old_catalog.withColumn("in_old", F.lit(True)), allowMissingColumns=True
        )
        .unionByName(
            new_catalog.withColumn("in_new", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*catalog_key)
        .agg(
            F.expr("""CASE WHEN bool_or(in_old) AND bool_or(in_new) THEN 'kept'
                        WHEN bool_or(in_new) THEN 'added'
                        WHEN bool_or(in_old) THEN 'removed'
                        ELSE 'unlisted' END AS change"""),
            F.count("list_rows").alias("stored_lists"),
            F.expr("coalesce(sum(list_rows), 0) AS stored_rows"),
        )
    )
