"""Synthetic training examples for the PII model, for use when no reviewed spans are available.

Synthetic PII values and similar-looking non-PII values are inserted into corpus excerpts. The model
therefore trains on context from the corpus itself, and no real person's data is labelled.
"""

import re
import string
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from markbook.llm.documents import text_or_empty
from markbook.llm.kernels import names
from markbook.llm.kernels.candidates import (
    PII_CUES,
    PII_TYPES,
    NON_PII_CUES,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

EXAMPLES_SCHEMA = pa.schema(
    {"text": pa.string(), "kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)

# Template placeholders, each replaced by a random choice from its values. In addition, W is a word
# from the excerpt and ^ is a capitalized word from the excerpt.
_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "X": "0123456789abcdef",
    "?": "ABCDEGHKLMPRS",
    "~": names.PARTICLES,
    "&": names.ROLES,
    "<": names.STREET_OPENINGS,
    "=": names.STREET_SUFFIXES,
    ">": names.STREET_ENDINGS,
}
_DATE_FORMATS = [
    "%Y-%m-%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%y",
    "%d %B %Y",
    "%B %d, %Y",
    "%d %b %Y",
]
# Templates for each PII type.
_PERSONAL_FORMATS = {
    "email": [
        "W.##@W.example",
        "W @ W.example",
        "W [at] W [dot] example",
        "W(at)W.example",
        "W.W at W dot example",
        "W{at}W{dot}example",
    ],
    "ip": [
        "1##.##.1##.##",
        "N#.#.##.1##",
        "N#[.]1##[.]#[.]##",
        "2001:db8::XXXX:XX",
        "2001:db8:XXXX:X:XXXX:XXX:XXXX:XXXX",
    ],
    "card": [
        "4###############",
        "N###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N##-####",
        "N##N######",
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "00N# ### #######",
        "0N# #### ####",
        "0N## / #######",
        "0N ## ## ## ##",
        "6## ## ## ##",
    ],
    "ssn": ["1##-N#-N###", "5##-N#-N###", "4## N# N###"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "GB00 ???? #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "ES00####################",
    ],
    "birth_date": _DATE_FORMATS,
    "name": ["^", "^ ^", "^ ?. ^", "^ ^-^", "^ ~ ^", "^ ^ ^", "^ O'^"],
    "address": [
        "N# ^ >",
        "N##? ^ ^ >",
        "1### ^ >, ^, ?? #####",
        "N ^ >, ^ ??# #??",
        "^= N#",
        "^= N, ##### ^",
        "N# < ~ ^",
        "N, < ^ ^, ##### ^",
        "< ~ ^, N#",
        "< ^ N, ##### ^",
    ],
}
# Hard negatives that the candidate generators also match: reference numbers, ISBNs, versions,
# times, amounts, ranges, tables, MAC and web addresses, generic greetings, and dates.
_HARMLESS_FORMATS = [
    "N######",
    "N########",
    "16########",
    "16###########",
    "################",
    "##################",
    "###-#######-#######",
    "??-########",
    "??##??############",
    "978-#-####-####-#",
    "#.##.#.N###",
    "#.#.##",
    "#.##########",
    "1#:3#:0#",
    "N# ### ###",
    "N.###.###",
    "$N#####.##",
    "19##-20##",
    "19## 20## 20##",
    "## ### # ## #### ##",
    "#.## #.## ##.# #.##",
    "XX:XX:XX:XX:XX:XX",
    "XXXX#########XXX#######XXXX",
    "W at W.example",
    "Dear &",
    "Regards, ^ &",
    *_DATE_FORMATS,
]
# These formats count as PII only after a PII cue word; after any other word they are non-PII.
_CUE_REQUIRED_FORMATS = {*_DATE_FORMATS, "N##N######"}
_AMBIGUOUS_KINDS = ("card", "phone", "name")
# Numbers often appear in lists and table rows, where only the format marks each value's boundary.
_LISTED_KINDS = ("ip", "card", "phone", "ssn", "iban")
_LIST_SEPARATORS = [" ", " ", ", ", " / "]
_EXCERPT_CHARS = 240


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    if template in _DATE_FORMATS:
        return (date(1940, 1, 1) + timedelta(rng.randrange(30_000))).strftime(template)
    choices = _ALPHABETS | {"W": words, "^": [word.capitalize() for word in words]}
    return "".join(
        rng.choice(choices[char]) if char in choices else char for char in template
    )


def _generate_name_prefix(cue: str | None, rng: Random) -> str:
    """Return a name prefix: the cue plus a label (e.g. "file name:"), or a random one if no cue."""
    if cue:
        return f"{cue} {rng.choice(names.LABELS)} "
    title = rng.choice(names.TITLES) + rng.choice(["", "."])
    return (
        rng.choice([title, f"Dear {title}", rng.choice(names.INTRODUCTIONS), "Name:"])
        + " "
    )


def _with_checksum(kind: str, value: str, rng: Random) -> str:
    """Set a valid checksum on a card number or IBAN, skipping 20% of values to simulate typos."""
    if rng.random() < 0.2:
        return value
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(extract_digits(value[:-1]) + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value


def _generate_list_context(
    kind: str | None, template: str, words: list[str], rng: Random
) -> tuple[str, str]:
    """Generate the list entries before and after a value, from its template or any listed PII type."""

    def generate_entry() -> str:
        if kind is None or rng.random() < 0.3:
            return _with_checksum(kind, _fill_template(template, words, rng), rng)
        other_kind = rng.choice(_LISTED_KINDS)
        value = _fill_template(rng.choice(_PERSONAL_FORMATS[other_kind]), words, rng)
        return _with_checksum(other_kind, value, rng)

    separator = rng.choice(_LIST_SEPARATORS)
    position = rng.choice(["first", "inner", "last"])
    before = "" if position == "first" else generate_entry() + separator
    return before, "" if position == "last" else separator + generate_entry()


def generate_synthetic_example(excerpt: str, rng: Random) -> dict:
    """Insert one synthetic value at a word boundary, preceded by a cue word about half the time.

    40% of numeric values are placed in a list whose other entries are unlabelled.
    """
    words = re.findall(r"[^\W\d_]{2,}", excerpt) or ["name"]
    kind = rng.choice(PII_TYPES)
    template = rng.choice(_PERSONAL_FORMATS[kind])
    cues = PII_CUES[kind]
    has_cue = rng.random() < 0.5
    if rng.random() < 0.45:
        kind = None
        template = rng.choice(_HARMLESS_FORMATS)
        cues = NON_PII_CUES
    elif kind in _AMBIGUOUS_KINDS and rng.random() < 0.2:
        kind, cues, has_cue = None, NON_PII_CUES, True
    elif template in _CUE_REQUIRED_FORMATS:
        has_cue = True
    value = _with_checksum(kind, _fill_template(template, words, rng), rng)
    # Without digit grouping or a valid checksum, only a cue distinguishes a card from a serial number.
    has_cue |= kind == "card" and value.isdigit() and luhn_remainder(value) != 0
    cue = rng.choice(cues.split()) if has_cue else None
    if template in _PERSONAL_FORMATS["name"]:
        prefix = _generate_name_prefix(cue, rng)
    else:
        prefix = (
            cue + rng.choice([" ", ": ", " no. ", " is ", " on ", " me at "])
            if cue
            else ""
        )
    insert_at = excerpt.find(" ", rng.randint(0, len(excerpt))) + 1
    in_list = (
        kind in (None, *_LISTED_KINDS) and extract_digits(value) and rng.random() < 0.4
    )
    list_prefix, list_suffix = (
        _generate_list_context(kind, template, words, rng) if in_list else ("", "")
    )
    before = excerpt[:insert_at] + prefix + list_prefix
    after = (
        list_suffix
        + rng.choice([" ", " ", ", ", ". ", "\n", ") "])
        + excerpt[insert_at:]
    )
    start, end = len(before), len(before) + len(value)
    return {"text": before + value + after, "kind": kind, "start": start, "end": end}


def _sample_excerpts(docs: DataFrame, count: int, seed: int) -> list[str]:
    """Sample up to ``count`` excerpts by hash, so the result is independent of partitioning."""
    text = F.make_valid_utf8(text_or_empty())
    doc_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    start = 1 + doc_hash % F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))
    candidates = docs.where(doc_hash / 2.0**63 * docs.count() <= 2 * count)
    excerpts = candidates.select(
        F.substr(text, start, F.lit(_EXCERPT_CHARS)).alias("excerpt")
    )
    return [
        row.excerpt
        for row in excerpts.distinct().orderBy(F.xxhash64("excerpt")).take(count)
    ]


def generate_synthetic_examples(
    docs: DataFrame, examples: int = 10_000, excerpts: int = 1_000, seed: int = 1
) -> DataFrame:
    """Generate ``examples`` labelled spans from a sample of at most ``excerpts`` documents.

    Each row has a ``text`` and the ``start``, ``end`` and ``kind`` of the inserted value. ``kind``
    is null for non-PII values. If the corpus is empty or a text is null, an empty excerpt is used.
    """
    sampled_excerpts = _sample_excerpts(docs, excerpts, seed) or [""]

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rngs = (
                Random(f"{seed}:{example_id}") for example_id in batch["id"].to_pylist()
            )
            rows = [
                generate_synthetic_example(rng.choice(sampled_excerpts), rng)
                for rng in rngs
            ]
            yield pa.RecordBatch.from_pylist(rows, EXAMPLES_SCHEMA)

    return docs.sparkSession.range(examples).mapInArrow(
        generate_batches, from_arrow_schema(EXAMPLES_SCHEMA)
    )
