"""Resolve venue spelling variants to a canonical name, city and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.venues import (
    extract_country_code,
    is_indoor,
    normalize_place,
    extract_place,
)
from markbook.operators.cleaning import with_country
from markbook.scaling.joins import null_safe_join
from markbook.scaling.scratch import materialize


def match_spellings(typed_df: DataFrame) -> DataFrame:
    """Assign each distinct venue string a stable ``venue_id`` shared by its spelling variants.

    Strings match if they end with the same country code and differ only in case, accents,
    punctuation, abbreviations or the indoor marker. A missing country code is inferred if the
    matching venue exists in exactly one country.
    """
    venue = F.col("venue")
    spellings_df = materialize(
        typed_df.dropna(subset="venue")
        .groupBy("venue")
        .agg(F.count("*").alias("listings"))
        .withColumns(
            {"place": extract_place(venue), "code": extract_country_code(venue)}
        )
        .withColumn("words", normalize_place(F.col("place")))
        .withColumn("words", F.expr("if(words = '', place, words)"))
    )
    unambiguous_codes_df = spellings_df.groupBy("words").agg(
        F.expr("if(min(code) = max(code), min(code), NULL) AS sole_code")
    )
    return (
        null_safe_join(spellings_df, unambiguous_codes_df, ["words"])
        .withColumn("code", F.coalesce("code", "sole_code"))
        .select(
            "venue",
            F.expr("left(sha2(to_json(array(words, code)), 256), 24) AS venue_id"),
            "place",
            "code",
            is_indoor(venue).alias("indoor"),
            "listings",
        )
    )


def build_canonical_venues(spellings_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate the output of `match_spellings` to one row per venue with a canonical spelling.

    Prefer spellings that separate the city with a comma, then mixed case, then the most frequent.
    If a venue is only a city, the city is also used as its name. Stadiums in different cities can
    share a name, so ``venue`` holds the full spelling with its country code.
    """
    sort_key = (
        "struct(NOT contains(place, ','), place = upper(place), -listings, place)"
    )
    venues_df = (
        spellings_df.groupBy("venue_id", "code", "place")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("listings").alias("listings"),
            F.expr("sum(if(indoor, listings, 0)) AS indoor_listings"),
        )
        .groupBy("venue_id", "code")
        .agg(
            F.expr(f"min({sort_key}).place AS place"),
            *(
                F.sum(name).alias(name)
                for name in ("spellings", "listings", "indoor_listings")
            ),
        )
        .withColumn("parts", F.split("place", " ?, ?"))
    )
    return with_country(venues_df, countries, "country", F.col("code")).selectExpr(
        "venue_id",
        "parts[0] AS name",
        "coalesce(get(parts, 1), parts[0]) AS city",
        "upper(code) AS country_code",
        "country",
        "spellings",
        "listings",
        "indoor_listings",
        "concat_ws(' ', place, concat('(', upper(code), ')')) AS venue",
    )
