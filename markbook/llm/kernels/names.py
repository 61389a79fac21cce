"""Find candidate spans for person names and street addresses in four languages.

Names are matched after a title or introduction, and streets next to a house number. Every possible
start and end produces a candidate. Only a few words are scanned per match, so the runtime is linear
in the text length.
"""

import re
from collections.abc import Iterable, Iterator

# Name prefixes in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Mx Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
LABELS = ["name:", "Name:", "name is", "Name ist"]
INTRODUCTIONS = [
    "Dear",
    "Regards,",
    "regards,",
    "Sincerely,",
    "heiße",
    "m'appelle",
    "llamo",
]
# Generic forms of address that are not person names.
ROLES = "Sir Madam Customer Reader User Member Editor President Team Colleagues Friends All".split()
# Lowercase particles within person and street names.
PARTICLES = "van von der de del des du la le los".split()
# Street types, grouped by whether they follow the name, are attached to it or precede it.
STREET_ENDINGS = (
    "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Way Court Square".split()
)
STREET_SUFFIXES = "straße strasse str. weg platz allee gasse".split()
STREET_OPENINGS = (
    "rue Rue avenue Avenue boulevard chemin calle Calle Avenida Plaza Paseo".split()
)

Extent = tuple[int, int]


def _build_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(word.replace('.', '[.]') for word in words)})"


# Usable as a prefilter: names are only detected after a match. Works in Arrow and Python regexes.
NAME_PREFIX_PATTERN = rf"(?:{_build_alternation(TITLES)}\.?|{_build_alternation(LABELS + INTRODUCTIONS)})(?: |\r?\n)"

_CAPITAL = r"[^\W\d_a-zß-ÿ]"
_LETTER = r"[^\W\d_]"
_CAPITALISED_WORD_PATTERN = (
    rf"{_CAPITAL}(?:\.(?= {_CAPITAL})|{_LETTER}*+(?:['’-]{_LETTER}++)*+)"
)
_PARTICLES_PATTERN = rf"(?:{_build_alternation(PARTICLES)} ){{0,2}}"
_PROPER_NOUN_PATTERN = _PARTICLES_PATTERN + _CAPITALISED_WORD_PATTERN
# Maximum words per name, and maximum characters to search for a street before its house number.
_MOST_WORDS, _STREET_CHARS = 4, 80

_NAME_PREFIX_RE = re.compile(rf"\b{NAME_PREFIX_PATTERN}")
_NEXT_WORD_RE = re.compile(rf"(?:(?<=\s)| ){_PROPER_NOUN_PATTERN}")
_HOUSE_NUMBER = re.compile(r"[0-9](?<![\w.,:/-].)[0-9]{0,4}+[A-Za-z]?\b")
_STREET_SUFFIX = re.compile(rf" {_build_alternation(STREET_ENDINGS)}\Z")
_STREET_PREFIX = re.compile(rf",? {_build_alternation(STREET_OPENINGS)}(?= )")
_STREET_BEFORE_NUMBER = re.compile(
    rf"(?<![\w-])(?:{_build_alternation(STREET_OPENINGS)}(?: {_PROPER_NOUN_PATTERN}){{1,{_MOST_WORDS}}},?"
    rf"|{_CAPITAL}[\w-]*? ?(?i:{_build_alternation(STREET_SUFFIXES)})) \Z"
)
# The postal code either precedes the town or follows it (US and UK formats).
_TOWN = rf"{_CAPITALISED_WORD_PATTERN}(?: {_PROPER_NOUN_PATTERN})?"
_LOCALITY = re.compile(
    rf",?\s(?:[0-9]{{4,5}} {_CAPITALISED_WORD_PATTERN}"
    rf"|{_TOWN},? (?:[A-Z]{{2}} [0-9]{{5}}|[A-Z]{{1,2}}[0-9][0-9A-Z]? [0-9][A-Z]{{2}})\b)"
)
_NEXT_CAPITALISED_WORD = re.compile(rf" {_PARTICLES_PATTERN}{_CAPITAL}")
_NON_NAME_WORDS = frozenset(ROLES + TITLES)


def _word_ends(text: str, offset: int) -> Iterator[int]:
    """Yield the end offsets of up to ``_MOST_WORDS`` capitalised words following ``offset``."""
    for _ in range(_MOST_WORDS):
        if not (word := _NEXT_WORD_RE.match(text, offset)):
            return
        yield (offset := word.end())


def name_extents(text: str) -> Iterator[Extent]:
    """Yield candidate spans after each name prefix, extending by one capitalised word at a time."""
    for prefix in _NAME_PREFIX_RE.finditer(text):
        yield from ((prefix.end(), end) for end in _word_ends(text, prefix.end()))


def _street_extents(text: str, house_number: re.Match) -> Iterator[Extent]:
    if prefix := _STREET_PREFIX.match(text, house_number.end()):
        yield from (
            (house_number.start(), end) for end in _word_ends(text, prefix.end())
        )
    else:
        ends = _word_ends(text, house_number.end())
        street_ends = (
            end
            for end in ends
            if _STREET_SUFFIX.search(text, house_number.end() + 1, end)
        )
        yield from ((house_number.start(), end) for end in street_ends)
    search_start = max(0, house_number.start() - _STREET_CHARS)
    if street := _STREET_BEFORE_NUMBER.search(text, search_start, house_number.start()):
        yield street.start(), house_number.end()


def address_extents(text: str) -> Iterator[Extent]:
    """Yield street and house number spans, with and without any trailing town and postal code."""
    for house_number in _HOUSE_NUMBER.finditer(text):
        for start, end in _street_extents(text, house_number):
            yield start, end
            if locality := _LOCALITY.match(text, end):
                yield start, locality.end()


def is_name(value: str) -> bool:
    """Return whether a candidate name contains no role or title words."""
    return _NON_NAME_WORDS.isdisjoint(value.split())


def may_continue(trailing_text: str) -> bool:
    """Return whether the text following a name or street could be part of it."""
    return bool(
        _NEXT_CAPITALISED_WORD.match(trailing_text) or _LOCALITY.match(trailing_text)
    )
