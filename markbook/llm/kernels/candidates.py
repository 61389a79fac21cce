"""Find candidate PII spans in text and extract the features used to classify them.

Every pattern runs in linear time on any input.
"""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from markbook.llm.kernels.names import (
    NAME_PREFIX_PATTERN,
    address_extents,
    may_continue,
    is_name,
    name_extents,
)

STRICT_PII_TYPES = ("email", "ip", "card", "phone")
FREE_TEXT_PII_TYPES = ("name", "address")
PII_TYPES = (*STRICT_PII_TYPES, "ssn", "iban", "birth_date", *FREE_TEXT_PII_TYPES)

# Texts that do not match have no spans. Compatible with both the Arrow and Python regex engines.
PII_PREFILTER_PATTERN = (
    r"(?i:[0-9@]|[ \[({]dot[ \])}]|[\[({]at[\])}]| at [^ .]+\.[^\s.]|:[a-f]{0,4}:)|"
    + NAME_PREFIX_PATTERN
)

# Context keywords for each PII type, in English, German, French and Spanish.
PII_CUES = {
    "email": "email e-mail mail contact write reach courriel correo",
    "ip": "ip address host client login adresse dirección",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone mobile cell call fax telefon handy téléphone teléfono móvil",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born dob birth birthday geboren né née nacido nacimiento",
    "name": "my full first last patient customer applicant mein je",
    "address": "lives living resides home deliver ship wohnt anschrift habite vive domicilio",
}
# Context keywords that indicate a false positive: a value that only looks like PII.
NON_PII_CUES = """
    order invoice tracking serial ref reference isbn sku part model version build release commit
    timestamp total price population published updated since until page visit available mac
    file product company brand project bestellung rechnung commande facture pedido factura
"""


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a value."""
    return re.sub("[^0-9]", "", value)


def luhn_remainder(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10


def iban_remainder(value: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip(value: str) -> bool:
    if ":" not in value:
        octets = (octet.lstrip("0") for octet in re.findall("[0-9]+", value))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    return (
        12 <= len(digits := extract_digits(value)) <= 19 and luhn_remainder(digits) == 0
    )


_VALIDATORS = {
    "email": lambda value: "@" in value,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    "ssn": lambda value: not re.match(
        "000|666|9|...00|.....0000", extract_digits(value)
    ),
    "iban": lambda value: iban_remainder(value) == 1,
    "birth_date": lambda value: bool(re.search("(?:19|20)[0-9]{2}", value)),
    "name": is_name,
    "address": lambda value: not value.startswith("0"),
}

# Group 1 captures the value. A second alternative skips long runs in which no match can start.
_STRICT_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]{32,}"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]{32,}"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield well-formed email and IP addresses, card numbers and international phone numbers."""
    for pii_type, pattern in _STRICT_PATTERNS.items():
        matches = (match for match in pattern.finditer(text) if match[1])
        yield from (
            Span(pii_type, *match.span())
            for match in matches
            if _VALIDATORS[pii_type](match[1])
        )


_AT = r"(?: ?(?:@|[\[({]at[\])}]) ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_MONTH_NAME_PATTERN = r"[^\W\d_]{3,10}\.?"
# Group 1 captures the candidate. A lookahead allows overlapping matches.
_LOOSE_PATTERNS = {
    "email": re.compile(
        rf"(?i)(?<![\w.%+-])(?=([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++))"
    ),
    "ip": re.compile(
        r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}+:){2,7}+[0-9a-f]{1,4}+)(?![\w:])"
    ),
    "birth_date": re.compile(
        r"\b([0-9]{1,4}[-./][0-9]{1,2}[-./][0-9]{1,4}"
        rf"|(?:[0-9]{{1,2}}\.? {_MONTH_NAME_PATTERN}|{_MONTH_NAME_PATTERN} [0-9]{{1,2}},) [0-9]{{4}})\b"
    ),
}
_IBAN_RE = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_DIGIT_GROUP_RE = re.compile(r"\(\+?[0-9]++\)|\+?[0-9]++")
_GROUP_SEPARATOR_RE = re.compile(r" ?[-./]? ?|\[\.\]")
# Maximum digit groups per number, and the allowed digit counts for each PII type.
_MAX_DIGIT_GROUPS = 7
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "ssn": range(9, 10),
    "card": range(12, 20),
}


def _find_loose_spans(text: str) -> Iterator[Span]:
    for pii_type, pattern in _LOOSE_PATTERNS.items():
        yield from (Span(pii_type, *match.span(1)) for match in pattern.finditer(text))


def _find_iban_spans(text: str) -> Iterator[Span]:
    """Yield a span for each possible end of an IBAN, as trailing capitals may be unrelated words."""
    for match in _IBAN_RE.finditer(text):
        ends = (match.start() + group.end() for group in re.finditer("[^ ]+", match[1]))
        yield from (
            Span("iban", match.start(), end)
            for end in ends
            if end >= match.start() + 15
        )


def _find_numeric_spans(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups once per PII type that fits its digit count."""
    window: deque[re.Match] = deque(maxlen=_MAX_DIGIT_GROUPS)
    for group in _DIGIT_GROUP_RE.finditer(text):
        if window and not _GROUP_SEPARATOR_RE.fullmatch(
            text, window[0].end(), group.start()
        ):
            window.clear()
        window.appendleft(group)
        n_digits = 0
        for n_groups, first_group in enumerate(window, start=1):
            n_digits += len(first_group[0].strip("(+)"))
            bounds = first_group.start(), group.end()
            yield from (
                Span(pii_type, *bounds)
                for pii_type, allowed in _DIGIT_COUNT_RANGES.items()
                if n_digits in allowed
            )
            if n_groups == 4 and text.count(".", *bounds) == 3:
                yield Span("ip", *bounds)


def _find_free_text_spans(text: str) -> Iterator[Span]:
    yield from (Span("name", *bounds) for bounds in name_extents(text))
    yield from (Span("address", *bounds) for bounds in address_extents(text))


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for generator in (
        _find_loose_spans,
        _find_iban_spans,
        _find_numeric_spans,
        _find_free_text_spans,
    ):
        yield from generator(text)


class SpanFeatures(NamedTuple):
    """Format and context features of a span. Cue distances are measured in words."""

    kind: int
    is_valid: bool
    has_usual_grouping: bool
    length: int
    digits: int
    letters: int
    first_digit: int
    groups: int
    first_group: int
    last_group: int
    shortest_group: int
    longest_group: int
    spaces: int
    dots: int
    hyphens: int
    brackets: int
    has_plus: bool
    spells_dot: bool
    continues_before: bool
    continues_after: bool
    words_go_on: bool
    is_amount: bool
    own_cue_distance: int
    other_cue_distance: int
    bond_before: int
    group_before: int
    digits_before: int
    bond_after: int
    group_after: int
    digits_after: int


_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 5
_TYPE_BY_CUE = dict.fromkeys(NON_PII_CUES.split(), "other") | {
    word: pii_type for pii_type, words in PII_CUES.items() for word in words.split()
}
# Common digit groupings for each PII type. A span that crosses two numbers rarely matches.
_GROUPING_PATTERNS = {
    "card": r"\d{13,19}|\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})",
    "ssn": r"\d{3}([ -])\d{2}\1\d{4}",
    "phone": (
        r"\d{10}|(?:\+1 )?(?:\(\d{3}\) |\d{3}-)?\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"
        r"|(?:(?:\+|00)\d{1,3} |0)\d{2,4}(?: /)? (?:\d{6,8}|\d{3,4} \d{4})"
        r"|(?:0\d \d\d|\d{3})(?: \d\d){3}"
    ),
}
# Groups 1-3 capture the separator, from loosest to tightest; group 4 is the nearest digit group.
_ADJACENT_NUMBER_RE = re.compile(
    r"(?:(, [+()]?| / [+()]?| [+(])|( \)?)|([-.,/]|[\[\]]\.[\[\]]))"
    r"([0-9]++)(?:[\[\] ().-]{1,3}[0-9]++)*+"
)


def _describe_adjacent_number(context: str) -> tuple[int, int, int]:
    """Extract features of the number next to a span. Left context must be passed in reversed.

    Returns the separator tightness, the digit count of the nearest group and the total digit count.
    These distinguish a neighbouring list item from the continuation of a longer number.
    """
    if not (match := _ADJACENT_NUMBER_RE.match(context)):
        return 0, 0, 0
    tightness = next(group for group in (1, 2, 3) if match[group])
    return tightness, len(match[4]), len(extract_digits(match[0]))


def extract_features(text: str, span: Span) -> SpanFeatures:
    """Extract the format and context features of a candidate span."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    next_chars = right_context[:4]
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall(r"\w+", value)]
    preceding_words = re.findall(r"[^\W\d_]+", left_context.lower())[
        : -1 - _CONTEXT_WORDS : -1
    ]
    # Use only the nearest cue, since a more distant one refers to an earlier value.
    cues = (
        (i, _TYPE_BY_CUE[word])
        for i, word in enumerate(preceding_words)
        if word in _TYPE_BY_CUE
    )
    cue_distance, cue_type = next(cues, (_CONTEXT_WORDS, None))
    tightness_before, group_before, digits_before = _describe_adjacent_number(
        left_context[::-1]
    )
    tightness_after, group_after, digits_after = _describe_adjacent_number(
        right_context
    )
    return SpanFeatures(
        kind=PII_TYPES.index(span.kind),
        is_valid=_VALIDATORS[span.kind](value),
        has_usual_grouping=bool(
            re.fullmatch(_GROUPING_PATTERNS.get(span.kind, "(?s).*"), value)
        ),
        length=len(value),
        digits=len(digits),
        letters=sum(group_lengths) - len(digits),
        first_digit=int(digits[:1] or -1),
        groups=len(group_lengths),
        first_group=sum(group_lengths[:1]),
        last_group=sum(group_lengths[-1:]),
        shortest_group=min(group_lengths, default=0),
        longest_group=max(group_lengths, default=0),
        spaces=value.count(" "),
        dots=value.count("."),
        hyphens=value.count("-"),
        brackets=sum(map(value.count, "([{")),
        has_plus="+" in value,
        spells_dot="dot" in value.lower(),
        continues_before=bool(
            re.search(r"(?:[\w#/]|[0-9)][-., ]{1,3})\Z", left_context[-4:])
        ),
        continues_after=bool(re.match(r"\w|[-.,/ ]{1,3}\(?[0-9]", next_chars)),
        words_go_on=span.kind in FREE_TEXT_PII_TYPES and may_continue(right_context),
        is_amount=bool(
            re.search(r"[$€£] ?\Z", left_context[-2:])
            or re.match(r" ?[%€](?![%€])", next_chars)
        ),
        own_cue_distance=cue_distance if cue_type == span.kind else _CONTEXT_WORDS,
        other_cue_distance=cue_distance if cue_type != span.kind else _CONTEXT_WORDS,
        bond_before=tightness_before,
        group_before=group_before,
        digits_before=digits_before,
        bond_after=tightness_after,
        group_after=group_after,
        digits_after=digits_after,
    )
