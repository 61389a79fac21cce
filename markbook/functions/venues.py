"""Parse venue strings such as ``Olympic Stadium, Berlin (GER) (i)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.spelling import fold_case_and_accents

# Exactly three letters, digits or underscores in parentheses.
_COUNTRY_CODE_PATTERN = r"\(([\p{L}\p{N}_]{3})\)"
_TRAILING_CODE_PATTERN = rf"(?U){_COUNTRY_CODE_PATTERN}\s*\z"
_INDOOR_PATTERN = r"\([iI]\)"

# Canonical forms of abbreviations and spelling variants in venue names.
ABBREVIATIONS = {
    "stad": "stadium",
    "ctr": "centre",
    "center": "centre",
    "univ": "university",
}


def venue_code(venue: Column) -> Column:
    """Extract the first parenthesized code as is, even if it is not a country; null if absent."""
    return F.nullif(F.regexp_extract(venue, _COUNTRY_CODE_PATTERN, 1), F.lit(""))


def is_indoor(venue: Column) -> Column:
    """Check whether a venue contains the indoor marker ``(i)``."""
    return venue.rlike(_INDOOR_PATTERN)


def extract_country_code(venue: Column) -> Column:
    """Extract a venue's trailing country code in lowercase; null if absent."""
    code = F.regexp_extract(
        F.regexp_replace(venue, _INDOOR_PATTERN, ""), _TRAILING_CODE_PATTERN, 1
    )
    return F.nullif(F.lower(code), F.lit(""))


def extract_place(venue: Column) -> Column:
    """Strip the indoor marker and trailing country code, and collapse whitespace."""
    stripped = F.regexp_replace(
        F.regexp_replace(venue, _INDOOR_PATTERN, ""), _TRAILING_CODE_PATTERN, ""
    )
    return F.trim(F.regexp_replace(stripped, r"(?U)\s+", " "))


def normalize_place(place: Column) -> Column:
    """Lowercase a place name, strip accents and punctuation, and expand common abbreviations."""
    words = F.regexp_extract_all(
        fold_case_and_accents(place), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    abbreviation_map = F.create_map(
        *(F.lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    expanded = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(abbreviation_map, word), word)
    )
    return F.array_join(expanded, " ")
