"""Select, merge and sort cleaned rows for publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.disciplines import RELAYS, mark_sort_key
from markbook.functions.labels import group_file_name
from markbook.scaling.ranking import with_group_rank
from markbook.schema import CLEANED_COLUMNS, GROUP_KEY
from markbook.scope import ALL_TIME, SEASONS

# Athlete-level columns that do not apply to relay teams.
PERSONAL_COLUMNS = ["dob", "age_at_event"]
RELAY_COLUMNS = [name for name in CLEANED_COLUMNS if name not in PERSONAL_COLUMNS]


def season_rows(df: DataFrame) -> DataFrame:
    """Return the rows of the yearly datasets, which use ``list_year``. Duplicates are kept."""
    return df.where(f"mode = '{SEASONS}' AND list_year IS NOT NULL")


def all_time_rows(cleaned: DataFrame) -> DataFrame:
    """Return the rows of the all-time dataset, deduplicated on the 21 cleaned columns."""
    return cleaned.where(f"mode = '{ALL_TIME}'").select(*CLEANED_COLUMNS).distinct()


def individual_events(cleaned: DataFrame, sex: str | None = None) -> DataFrame:
    """Return non-relay rows, including those of unknown type, optionally filtered by ``sex``."""
    individual_rows = cleaned.where(f"NOT type <=> '{RELAYS}'")
    return (
        individual_rows if sex is None else individual_rows.where(F.col("sex") == sex)
    )


def relay_events(cleaned: DataFrame) -> DataFrame:
    """Return the relay rows without the athlete-level columns."""
    return cleaned.where(f"type = '{RELAYS}'").drop(*PERSONAL_COLUMNS)


def with_sort_position(cleaned: DataFrame) -> DataFrame:
    """Add ``sort_pos``, the row's rank within its group, best mark first. Ties share a rank."""
    return with_group_rank(cleaned, GROUP_KEY, mark_sort_key(), "sort_pos")


def merged_groups(cleaned: DataFrame) -> DataFrame:
    """Return each discipline group's file name, merged slugs, list count and row count."""
    return (
        cleaned.groupBy(*GROUP_KEY, "discipline", "source_id", "age_cat")
        .count()
        .groupBy(*GROUP_KEY)
        .agg(
            F.array_join(F.array_sort(F.collect_set("discipline")), ",").alias("slugs"),
            F.count("*").alias("list_count"),
            F.sum("count").alias("row_count"),
        )
        .withColumn("file_name", group_file_name())
        .select(*GROUP_KEY, "file_name", "slugs", "list_count", "row_count")
    )
