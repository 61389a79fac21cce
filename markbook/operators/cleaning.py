"""Cleaning steps that convert raw string rows into the typed performance table.

Every step is a projection or a join to the country registry, so rows are never shuffled
and the same functions work for both batch and streaming.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.dates import compute_age, parse_date
from markbook.functions.disciplines import (
    BUILT_IN_ALIASES,
    classify_event,
    normalize_discipline,
)
from markbook.functions.numbers import null_if_missing, parse_mark, to_finite, to_whole
from markbook.functions.venues import venue_code
from markbook.scaling.evaluation import compile_apart
from markbook.schema import CLEANED_COLUMNS, RAW_COLUMNS

UNKNOWN_COUNTRY = "Unknown"


# Cache these expressions: they take hundreds of JVM calls to build and never change.
@cache
def _null_if_missing_token(name: str) -> Column:
    return null_if_missing(F.col(name))


@cache
def _numeric_columns() -> dict[str, Column]:
    return {
        "wind": to_finite(F.col("wind")),
        "result_score": to_whole(F.col("result_score")),
    }


@cache
def _date_columns() -> dict[str, Column]:
    return {name: parse_date(F.col(name)) for name in ("dob", "date")}


@cache
def _numeric_mark() -> Column:
    return parse_mark(F.col("mark"))


@cache
def _event_columns(
    discipline: str, event_type: str, aliases: tuple[tuple[str, str]]
) -> dict[str, Column]:
    return {
        "normalized_discipline": normalize_discipline(F.col(discipline), dict(aliases)),
        "track_field": classify_event(F.col(event_type)),
    }


def nullify_missing_tokens(raw: DataFrame) -> DataFrame:
    """Replace missing-value tokens with nulls in whichever raw columns are present."""
    raw_cols = [name for name in raw.columns if name in RAW_COLUMNS]
    return raw.withColumns({name: _null_if_missing_token(name) for name in raw_cols})


def cast_columns(raw: DataFrame) -> DataFrame:
    """Replace missing-value tokens with nulls and cast ``wind`` and ``result_score`` to numbers."""
    return nullify_missing_tokens(raw).withColumns(_numeric_columns())


def with_mark(rows: DataFrame) -> DataFrame:
    """Parse ``mark`` into a ``mark_numeric`` column."""
    return rows.withColumn("mark_numeric", _numeric_mark())


def with_dates(rows: DataFrame) -> DataFrame:
    """Parse ``dob`` and ``date`` in place and add ``age_at_event`` and ``season``."""
    derived_cols = {
        "age_at_event": compute_age(F.col("date"), F.col("dob")),
        "season": F.year("date"),
    }
    return rows.withColumns(_date_columns()).withColumns(derived_cols)


def with_event(
    rows: DataFrame,
    aliases: Mapping[str, str] = BUILT_IN_ALIASES,
    discipline: str = "discipline",
    event_type: str = "type",
) -> DataFrame:
    """Derive ``normalized_discipline`` and ``track_field`` from the two given columns."""
    return rows.withColumns(
        _event_columns(discipline, event_type, tuple(aliases.items()))
    )


def country_codes() -> dict[str, Column]:
    """Return the registry join key for each of the two country columns."""
    venue_country_code = venue_code(F.col("venue"))
    return {
        "nat_full": F.lower("nationality"),
        "venue_country": F.lower(venue_country_code),
    }


def with_country(
    rows: DataFrame, countries: DataFrame | None, name: str, code: Column
) -> DataFrame:
    """Set column ``name`` to the registry label for ``code``, defaulting to ``Unknown``."""
    if countries is None:
        return rows.withColumn(name, F.lit(UNKNOWN_COUNTRY))
    registry = countries.selectExpr("code AS _registry_code", "label AS _label")
    return (
        rows.withColumn("_code", code)
        .join(registry, F.expr("_code = _registry_code"), "left")
        .withColumn(name, F.coalesce("_label", F.lit(UNKNOWN_COUNTRY)))
        .drop("_code", "_registry_code", "_label")
    )


def with_countries(rows: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Set ``nat_full`` and ``venue_country``. Without a registry both are ``Unknown``."""
    for name, code in country_codes().items():
        rows = with_country(rows, countries, name, code)
    return rows


def derive_columns(
    typed_df: DataFrame,
    countries: DataFrame | None = None,
    aliases: Mapping[str, str] = BUILT_IN_ALIASES,
) -> DataFrame:
    """Derive the 21 cleaned columns from `cast_columns` output; passthrough columns come first."""
    passthrough_cols = [
        name for name in typed_df.columns if name not in CLEANED_COLUMNS
    ]
    return (
        compile_apart(typed_df)
        .transform(with_event, aliases)
        .transform(with_mark)
        .transform(with_dates)
        .transform(compile_apart)
        .transform(with_countries, countries)
        .select(*passthrough_cols, *CLEANED_COLUMNS)
    )


def clean(
    raw: DataFrame,
    countries: DataFrame | None = None,
    aliases: Mapping[str, str] = BUILT_IN_ALIASES,
) -> DataFrame:
    """Convert the 14 raw columns to 21 cleaned ones. Bad values never fail the job or drop rows."""
    return derive_columns(cast_columns(raw), countries, aliases)
