"""Event taxonomy: canonical discipline names, event classes and mark sort order."""

import json
from collections.abc import Mapping
from itertools import takewhile
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

RELAYS = "relays"

# Event types by class. Track events are timed, so lower marks are better.
TRACK_TYPES = ("sprints", "middlelong", "hurdles", RELAYS, "road-running", "race-walks")
FIELD_TYPES = ("throws", "jumps")
MIXED_TYPES = ("combined-events",)
KNOWN_TYPES = (*TRACK_TYPES, *FIELD_TYPES, *MIXED_TYPES)

# Maps alternative discipline slugs to canonical names. Aliases are applied in this order.
BUILT_IN_ALIASES = MappingProxyType(
    {
        "100m-hurdles": "100-metres-hurdles",
        "110m-hurdles": "110-metres-hurdles",
        "400m-hurdles": "400-metres-hurdles",
        "decathlon-u20": "decathlon",
        "decathlon-boys": "decathlon",
        "heptathlon-girls": "heptathlon",
    }
)

# Slug suffixes that specify an age group or the weight or height of an implement.
_VARIANT_SUFFIX_PATTERN = r"[-_](?:u18|u20|senior|girls|boys|[0-9]+(?:kg|g|cm))\z"


def _build_alias_map(aliases: Mapping[str, str]) -> Column:
    """Build an order-preserving map column from a single literal, for any number of aliases."""
    return F.from_json(F.lit(json.dumps(dict(aliases))), "map<string, string>")


def _apply_aliases(slug: Column, aliases: Mapping[str, str]) -> Column:
    """Replace aliases in order. Leading built-in aliases are inlined; the rest use ``aggregate``."""
    remaining_aliases = dict(aliases)
    for alias in takewhile(BUILT_IN_ALIASES.__contains__, aliases):
        slug = F.replace(slug, F.lit(alias), F.lit(remaining_aliases.pop(alias)))
    if not remaining_aliases:
        return slug
    entries = F.map_entries(_build_alias_map(remaining_aliases))
    return F.aggregate(
        entries, slug, lambda acc, entry: F.replace(acc, entry["key"], entry["value"])
    )


def normalize_discipline(
    slug: Column, aliases: Mapping[str, str] = BUILT_IN_ALIASES
) -> Column:
    """Map a raw slug to its canonical discipline name.

    An exact alias match maps directly to its target. Otherwise, aliases are replaced as substrings
    and one variant suffix is stripped. This is not idempotent, so apply it to raw slugs only: a
    second call would strip another suffix.
    """
    base_slug = F.regexp_replace(
        _apply_aliases(slug, aliases), _VARIANT_SUFFIX_PATTERN, ""
    )
    return F.coalesce(F.try_element_at(_build_alias_map(aliases), slug), base_slug)


def classify_event(event_type: Column) -> Column:
    """Map an event type to ``track``, ``field``, ``mixed`` or ``unknown``."""
    return (
        F.when(event_type.isin(*TRACK_TYPES), "track")
        .when(event_type.isin(*FIELD_TYPES), "field")
        .when(event_type.isin(*MIXED_TYPES), "mixed")
        .otherwise("unknown")
    )


def mark_sort_key(mark_col: str = "mark_numeric") -> Column:
    """Return an ascending sort key that puts the best mark first by negating non-track marks.

    Requires the ``track_field`` column. Invalid marks are stored as infinity, so they sort after
    valid marks in timed events and before them in all other events.
    """
    return F.when(F.col("track_field") == "track", F.col(mark_col)).otherwise(
        -F.col(mark_col)
    )
