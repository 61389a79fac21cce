"""Parse missing values, numbers and marks from results lists."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in CSV exports; matches the pandas defaults.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Sentinel for a mark that is present but not numeric, such as DNF.
INVALID_MARK = math.inf

# Stricter than a cast, which also accepts "7.5d", "0x1p3" and "Infinity".
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null. Tokens match exactly, without trimming."""
    exceeds_token_length = F.octet_length(text) > max(map(len, MISSING_TOKENS))
    return F.when(exceeds_token_length | ~text.isin(*MISSING_TOKENS), text)


def to_number(text: Column) -> Column:
    """Parse a decimal number, ignoring surrounding whitespace; null if invalid."""
    return F.get(F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN), 1), 0).cast(
        "double"
    )


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return number - number == 0


def to_finite(text: Column) -> Column:
    """Parse a finite number, such as a wind speed; null if invalid."""
    number = to_number(text)
    return F.when(is_finite(number), number)


def to_whole(text: Column) -> Column:
    """Parse a 32-bit integer, accepting forms such as ``950.0``; null if invalid."""
    number = to_number(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def to_mark_number(text: Column) -> Column:
    """Deserialize a parsed mark: a number, or ``inf`` for `INVALID_MARK`; null otherwise."""
    is_invalid = F.lower(text).isin("inf", "+inf", "infinity")
    return F.when(is_invalid, INVALID_MARK).otherwise(to_number(text))


def parse_mark(mark: Column) -> Column:
    """Convert a mark to seconds, metres or points.

    Accepts a number, ``M:S`` or ``H:M:S``, ignoring the hand-timing marker ``h`` in any position.
    Returns `INVALID_MARK` for any other string, and null only for null input.
    """
    parts = F.split(F.replace(F.replace(mark, F.lit("h")), F.lit("H")), ":")
    num_parts = F.size(parts)
    hours, minutes, seconds = (
        to_number(F.get(parts, num_parts - offset)) for offset in (3, 2, 1)
    )
    value = (
        F.when(num_parts > 2, hours * 3600).otherwise(0.0)
        + F.when(num_parts > 1, minutes * 60).otherwise(0.0)
        + seconds
    )
    return F.when(is_finite(value) & (num_parts <= 3), value).when(
        mark.isNotNull(), INVALID_MARK
    )


def classify_mark(mark_numeric: Column) -> Column:
    """Label a parsed mark as ``valid``, ``junk`` or ``missing``."""
    return (
        F.when(mark_numeric.isNull(), "missing")
        .when(mark_numeric == INVALID_MARK, "junk")
        .otherwise("valid")
    )


def printed_rank(rank: Column) -> Column:
    """Parse a rank such as ``7`` or a tied rank such as ``=2``; null if invalid."""
    return F.when(
        rank.rlike(r"^=?[0-9]{1,9}\z"), F.replace(rank, F.lit("=")).cast("int")
    )
