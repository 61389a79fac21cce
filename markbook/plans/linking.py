"""Publish individual results as a fact table with person, venue and event dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.analytics.identity import PROFILE_KEY, resolve_athlete_identities
from markbook.analytics.performances import EVENT_KEY, valid_performances
from markbook.analytics.venues import build_canonical_venues, match_spellings
from markbook.plans.warehouse import save
from markbook.scaling.joins import join_summary
from markbook.scaling.scratch import Stage, staging_area
from markbook.session import small_splits
from markbook.sources.folder import Folder

PERSON_COLUMNS = ["person_name", "person_dob", "person_country", "sex"]
_ID_COLUMNS = ["person_id", "venue_id", "event_id"]
_RESULT_KEY = ["date", "position", "mark_numeric"]
_MEASURES = ["wind", "result_score", "listings"]


def _id_of(key: Sequence[str | Column]) -> Column:
    """Hash the key columns into a surrogate id that is stable across runs."""
    return F.xxhash64(F.to_json(F.struct(*key)))


def _profile_id() -> Column:
    """Return the row's profile id, which equals ``person_id`` for a canonical profile."""
    source_columns = "competitor", "dob", "nat_full", "sex"
    return _id_of(
        [
            F.col(source).alias(name)
            for source, name in zip(source_columns, PERSON_COLUMNS)
        ]
    )


def check_referential_integrity(
    results: DataFrame, dimension: DataFrame, id_column: str
) -> None:
    """Raise ValueError unless each id in either table occurs exactly once in ``dimension``."""
    fact_ids = results.selectExpr(id_column, "0 AS rows")
    dim_ids = dimension.selectExpr(id_column, "1")
    id_counts = (
        fact_ids.dropna()
        .union(dim_ids)
        .groupBy(id_column)
        .agg(F.sum("rows").alias("rows"))
    )
    if violation := id_counts.where("rows != 1").first():
        raise ValueError(
            f"{id_column} {violation[id_column]} leads to {violation.rows} rows"
        )


def _deduplicate_results(
    performances: DataFrame, profiles: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Return one row per result, with its person, venue and event ids.

    String keys are replaced with ids before any shuffle. A person's id equals that of their
    canonical profile, so only variant profiles need a lookup.
    """
    results = performances.select(
        _profile_id().alias("profile_id"),
        F.when(F.col("venue").isNotNull(), _id_of(["venue"])).alias("spelling_id"),
        _id_of(EVENT_KEY).alias("event_id"),
        *_RESULT_KEY,
        *_MEASURES,
    )
    variants = profiles.where("profile_id != person_id").select(
        "profile_id", "person_id"
    )
    venue_lookup = spellings.select("spelling_id", "venue_id")
    with_venue_ids = join_summary(results, venue_lookup, ["spelling_id"], "left")
    return (
        join_summary(
            with_venue_ids, variants, ["profile_id"], "left", counted_in=results
        )
        .withColumn("person_id", F.coalesce("person_id", "profile_id"))
        .groupBy(*_ID_COLUMNS, *_RESULT_KEY)
        .agg(
            F.max("wind").alias("wind"),
            F.max("result_score").alias("result_score"),
            F.sum("listings").alias("listings"),
        )
    )


def _write_tables(
    cleaned: DataFrame, countries: DataFrame, folder: Folder, stage: Stage
) -> list[DataFrame]:
    """Write and return the persons, venues, events and results tables."""
    with small_splits(folder.spark):
        required_columns = dict.fromkeys(
            [*PROFILE_KEY, *EVENT_KEY, "venue", *_RESULT_KEY, *_MEASURES]
        )
        performances = stage(valid_performances(cleaned).select(*required_columns))
        ids = {"profile_id": _profile_id(), "person_id": _id_of(PERSON_COLUMNS)}
        profiles = stage(
            resolve_athlete_identities(performances)
            .withColumns(ids)
            .select(*ids, *PERSON_COLUMNS)
        )
        ids = {"spelling_id": _id_of(["venue"]), "venue_id": _id_of(["venue_id"])}
        spellings = stage(match_spellings(cleaned).withColumns(ids))
        for table, id_column in ((profiles, "profile_id"), (spellings, "spelling_id")):
            check_referential_integrity(table.limit(0), table, id_column)
        persons = profiles.where("profile_id = person_id").select(
            "person_id", *PERSON_COLUMNS
        )
        events = (
            performances.select(*EVENT_KEY)
            .distinct()
            .select(_id_of(EVENT_KEY).alias("event_id"), *EVENT_KEY)
        )
        return [
            save(persons, folder / "persons"),
            save(build_canonical_venues(spellings, countries), folder / "venues"),
            save(events, folder / "events"),
            save(
                _deduplicate_results(performances, profiles, spellings),
                folder / "results",
            ),
        ]


def publish_linked_results(
    cleaned: DataFrame, countries: DataFrame, folder: Folder
) -> DataFrame:
    """Overwrite ``persons``, ``venues``, ``events`` and ``results``, and return them joined.

    Results that differ only in the spelling of a person or venue are deduplicated, and their
    ``listings`` are summed. A result without a venue has a null ``venue_id``. All ids are
    validated, so a hash collision fails the job instead of silently merging two keys.
    """
    with staging_area(folder.spark) as stage:
        persons, venues, events, results = _write_tables(
            cleaned, countries, folder, stage
        )
    dimensions = persons, venues.select("venue_id", "venue", "city"), events.drop("sex")
    joined = results
    for id_column, dimension in zip(_ID_COLUMNS, dimensions):
        check_referential_integrity(results, dimension, id_column)
        joined = join_summary(
            joined, dimension, [id_column], "left", counted_in=results
        )
    performance_columns = [
        "type",
        "normalized_discipline",
        "date",
        "venue",
        "position",
        "mark_numeric",
    ]
    return joined.select(
        *_ID_COLUMNS, *PERSON_COLUMNS, *performance_columns, "city", *_MEASURES
    )
