"""Hand-edited configuration: discipline catalog, country registry, finished seasons and aliases."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.disciplines import BUILT_IN_ALIASES
from markbook.settings import BROADCAST_BYTES

log = logging.getLogger(__name__)

OPTIONS_FILE = "options.json"
COMPLETED_SEASONS_FILE = "completed_seasons.json"

_IS_ARRAY = r"json_array_length(body) IS NOT NULL AND body RLIKE r'\]\s*\z'"

_OPTION_TYPE = """
    struct<
        name: string,
        cases: array<struct<
            gender: string,
            ageCategory: string,
            regionType: string,
            values: array<struct<
                value: string,
                label: string,
                disciplineNameUrlSlug: string,
                typeNameUrlSlug: string>>>>>
"""


def read_config_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON files in a folder as rows of the ``config_files`` table."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    return files_df.selectExpr("_metadata.file_name AS file_name", "value AS body")


@dataclass(frozen=True)
class _ConfigDocument:
    """A JSON array from the configuration table, held as at most one row with an ``items`` column.

    Items remain JSON strings, so a schema mismatch in one does not affect the others.
    """

    parsed: DataFrame
    size_bytes: int

    def as_dimension(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a derived DataFrame, unless this document is too large."""
        can_broadcast = self.size_bytes <= BROADCAST_BYTES.of(df.sparkSession)
        return F.broadcast(df) if can_broadcast else df

    def cases_of(self, option_name: str) -> DataFrame:
        """Explode the cases of entries with this name; ``entry_no`` and ``case_no`` give the order."""
        return (
            self.parsed.selectExpr("posexplode_outer(items) AS (entry_no, entry)")
            .withColumn("entry", F.from_json("entry", _OPTION_TYPE))
            .where(F.col("entry.name") == option_name)
            .selectExpr("entry_no", "posexplode(entry.cases) AS (case_no, found)")
            .select("entry_no", "case_no", "found.*")
        )


def _load(config_df: DataFrame, file_name: str) -> _ConfigDocument:
    """Parse one document. If it is missing or not a JSON array, warn and treat it as empty."""
    file_df = config_df.where(F.col("file_name") == file_name)
    size_bytes, is_array = file_df.selectExpr(
        "octet_length(body)", _IS_ARRAY
    ).first() or (0, None)
    if not is_array:
        reason = "absent" if is_array is None else "unparsable"
        log.warning("configuration %s is %s and counts as empty", file_name, reason)
        file_df = file_df.limit(0)
    items = F.from_json("body", "array<string>", {"allowSingleQuotes": "false"})
    # A document is a single row, so flatten it in one partition to avoid shuffles.
    return _ConfigDocument(file_df.coalesce(1).select(items.alias("items")), size_bytes)


def discipline_catalog(
    config_df: DataFrame, file_name: str = OPTIONS_FILE
) -> DataFrame:
    """Return the disciplines per sex and age category, keeping the last of any duplicate cases."""
    document = _load(config_df, file_name)
    catalog_df = (
        document.cases_of("disciplineCode")
        .groupBy("gender", "ageCategory")
        .agg(F.max_by("values", F.struct("entry_no", "case_no")).alias("offered"))
        .selectExpr("gender AS sex", "ageCategory AS age_cat", "inline(offered)")
        .selectExpr(
            "sex",
            "age_cat",
            "disciplineNameUrlSlug AS discipline",
            "typeNameUrlSlug AS type",
        )
        .dropna(subset=["discipline", "type"])
        .distinct()
    )
    return document.as_dimension(catalog_df)


def country_registry(config_df: DataFrame, file_name: str = OPTIONS_FILE) -> DataFrame:
    """Return the last declared ``label`` for each country ``code``, without normalizing either."""
    document = _load(config_df, file_name)
    registry_df = (
        document.cases_of("region")
        .where("regionType = 'countries'")
        .selectExpr("entry_no", "case_no", "posexplode(values) AS (value_no, country)")
        .where("country.value != '' AND country.label != ''")
        .groupBy(F.col("country.value").alias("code"))
        .agg(
            F.max_by(
                "country.label", F.struct("entry_no", "case_no", "value_no")
            ).alias("label")
        )
    )
    return document.as_dimension(registry_df)


def finished_seasons(
    config_df: DataFrame, file_name: str = COMPLETED_SEASONS_FILE
) -> DataFrame:
    """Return the years marked as finished, with a null ``source_id`` meaning all sources."""
    return (
        _load(config_df, file_name)
        .parsed.selectExpr("explode(items) AS year")
        .selectExpr(
            "CAST(NULL AS bigint) AS source_id", "try_cast(year AS int) AS list_year"
        )
        .dropna(subset="list_year")
        .distinct()
    )


def merge_aliases(user_aliases_df: DataFrame) -> dict[str, str]:
    """Merge user-defined aliases with the built-in ones.

    A duplicate alias keeps the position of its first declaration and the target of its last.
    """
    alias_rows = (
        user_aliases_df.where("alias_slug != '' AND target_slug IS NOT NULL")
        .groupBy("alias_slug")
        .agg(
            F.expr("min(alias_no) AS place"),
            F.expr("max_by(target_slug, alias_no) target_slug"),
        )
        .orderBy("place")
        .collect()
    )
    return {
        **BUILT_IN_ALIASES,
        **{row.alias_slug: row.target_slug for row in alias_rows},
    }
