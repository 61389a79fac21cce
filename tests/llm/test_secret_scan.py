"""Tests for secret detection and masking. All credentials in this file are fake."""

from functools import cache
from itertools import pairwise
from math import inf, log10

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markbook.llm.kernels.guess_cost import (
    RankedDictionary,
    character_cost,
    find_min_cost_segmentation,
    match_dates_at,
    key_step,
)
from markbook.llm.kernels.periods import find_periodic_runs
from markbook.llm.queries import password_words
from markbook.llm.secret_scan import (
    FIXED_PATTERNS,
    find_secrets,
    mask_secrets,
    find_secrets_in_text,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sort_rows,
    make_prose,
    values,
    with_conflicting_columns,
)

RANKS = RankedDictionary({"password": 1, "summer": 20, "horse": 900})

TEXTS = {
    "password: Summer2019!": [("guessable", "Summer2019!")],
    "😀 PWD='x7#Qm 9v!Lr'": [("strong", "x7#Qm 9v!Lr")],
    "The password is qwerty1987.": [("guessable", "qwerty1987")],
    "db://ann:p4ssw0rd77@host/x": [("guessable", "p4ssw0rd77")],
    "run --token Zk3vX9qLp": [("strong", "Zk3vX9qLp")],
    "Authorization: Bearer eyJr.Xk29vLq": [("strong", "eyJr.Xk29vLq")],
    'API_KEY" = "Zk3vX9qLp0Tb"': [
        ("assign", "Zk3vX9qLp0Tb"),
        ("strong", "Zk3vX9qLp0Tb"),
    ],
    "secret=xxxxxxxxxxxxxxx": [("assign", "xxxxxxxxxxxxxxx")],
    "id AKIAMADEUP12345678 and AKIAMADEUP1234567": [("access", "AKIAMADEUP12345678")],
    "0123456789abcdef 0123456789abcde": [("hex", "0123456789abcdef")],
    "password: required": [],
    "token = ${TOKEN} or secret: <your key>": [],
    "The secret: Patience.": [("guessable", "Patience")],
    "password=trustno1": [("guessable", "trustno1")],
    "pwd: letmein": [("guessable", "letmein")],
    "password=123456": [("guessable", "123456")],
    "db://app:iloveyou@host": [("guessable", "iloveyou")],
    "paſſword=abcdefghijklmnop": [],
}


@pytest.mark.parametrize(
    ("value", "segments"),
    [
        ("P@ssw0rd", ["word"]),
        ("esroh", ["word"]),
        ("summer24.12.1987", ["word", "date"]),
        ("horsehorsehorse", ["repeat"]),
        ("zxcvbnm,", ["keyboard_walk"]),
        ("qwerty1999x9Hbhorse", ["keyboard_walk", "date", "brute_force", "word"]),
        ("", []),
    ],
)
def test_segmentation_identifies_pattern_types(value, segments):
    assert find_min_cost_segmentation(value, RANKS)[1] == segments


@pytest.mark.parametrize(
    ("unit", "kind"), [("z", "guessable"), ("x9Qz7/Lk3v-Tb2+mW8h_R", "strong")]
)
def test_long_value_is_reported_and_scored_without_truncation(unit, kind):
    text = "token=" + unit * 100_000
    expected_cost = pytest.approx(sum(map(character_cost, unit)) + 5)
    assert find_secrets_in_text(text, RANKS) == [
        ("assign", 6, len(text), None, None),
        (kind, 6, len(text), expected_cost, ["repeat"]),
    ]


def test_200_character_value_is_fully_segmented():
    value = "".join(f"summer{year}" for year in range(1970, 1990))
    assert (
        len(value) == 200
        and find_min_cost_segmentation(value, RANKS)[1] == ["word", "date"] * 20
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.text("ab", max_size=7), st.integers(1, 5)), max_size=5),
    st.booleans(),
)
def test_finds_all_periodic_runs_with_shortest_period(parts, is_doubled):
    text = "".join(unit * count for unit, count in parts) * (1 + is_doubled)
    expected = {}
    for period in range(len(text) // 2, 0, -1):
        mismatches = [
            i for i in range(len(text) - period) if text[i] != text[i + period]
        ]
        for left, right in pairwise([-1, *mismatches, len(text) - period]):
            if right - left > period:
                expected[left + 1, right + period] = period
    assert find_periodic_runs(text) == sorted(
        (*span, period) for span, period in expected.items()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(["horse", "1999", "asd", "sa", "a", "1", "ab", "!"]), min_size=1
    )
)
def test_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)[:40]

    def literal_cost(text: str) -> float:
        return min(sum(map(character_cost, text)), RANKS.cost(text))

    def segment_cost(start: int, end: int) -> float:
        text = value[start:end]
        unit = text[: (text * 2).find(text, 1)]
        steps = [*map(key_step, text, text[1:])]
        turns = sum(prev_step != step for prev_step, step in pairwise([None, *steps]))
        return min(
            literal_cost(text),
            (
                literal_cost(unit) + log10(len(value) // len(unit))
                if unit != text
                else inf
            ),
            log10(90 * len(value) * 6**turns) if len(text) > 2 and all(steps) else inf,
            *(
                date_cost
                for date_end, date_cost in match_dates_at(value, start)
                if date_end == end
            ),
        )

    @cache
    def min_suffix_cost(start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        return min(
            (
                log10(5) + segment_cost(start, end) + min_suffix_cost(end)
                for end in ends
            ),
            default=0,
        )

    assert find_min_cost_segmentation(value, RANKS)[0] == pytest.approx(
        min_suffix_cost(0) - log10(5)
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["Token", *'=: "é', "AKIA", "0123abcd", "ABCD1234"])))
def test_fixed_format_secrets_match_brute_force(parts):
    text = "".join(parts * 3)
    actual = [
        finding[:3]
        for finding in find_secrets_in_text(text, RANKS)
        if finding[0] in FIXED_PATTERNS
    ]
    assert actual == brute_force.find_fixed_format_secrets(text)


@pytest.mark.usefixtures("spark")
def test_distinguishes_weak_strong_and_placeholder_credentials():
    wordlist = password_words()
    assert wordlist.index("the") < wordlist.index("patience")
    for row in find_secrets(
        with_conflicting_columns(documents(enumerate(TEXTS))), wordlist
    ).collect():
        assert [(s.kind, row.text[s.start : s.end]) for s in row.secrets] == TEXTS[
            row.text
        ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("copies", [1, 1000])
def test_detects_secrets_regardless_of_duplicate_count(copies):
    # Fake credentials for testing only.
    secret_by_text = {
        "db://app:XkqZvbTrwmPd@host": "XkqZvbTrwmPd",
        "pwd=JwhNcfYlgsBt": "JwhNcfYlgsBt",
        "The password is qzhvmtxkbwrn. Type qzhvmtxkbwrn twice.": "qzhvmtxkbwrn",
    }
    docs = documents(enumerate([*secret_by_text] * copies))
    wordlist = password_words()
    rows = find_secrets(docs, wordlist).collect()
    findings = [
        (row.text, s.kind, row.text[s.start : s.end])
        for row in rows
        for s in row.secrets
    ]
    assert sort_rows(findings) == sort_rows(
        [(text, "strong", secret_by_text[text]) for text in secret_by_text] * copies
    )
    masked_texts = {row.text for row in mask_secrets(docs, wordlist).collect()}
    assert masked_texts == {
        text.replace(secret, "[SECRET]", 1) for text, secret in secret_by_text.items()
    }


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("marzipan", ["guessable"]),
        ("x7#Qm9vLx7#Qm9vL", ["strong"]),
        ("horse", ["guessable"]),
        ("your-api-key-here", []),
        ("ChangeMe", []),
        ("*" * 40, []),
    ],
)
def test_ignores_only_placeholders(value, kinds):
    ranks = RankedDictionary({"changeme": 6, "horse": 900, "marzipan": 20_000})
    assert [
        finding[0] for finding in find_secrets_in_text(f"pwd={value}", ranks)
    ] == kinds


@pytest.mark.usefixtures("spark")
def test_masks_all_secrets_and_preserves_other_text():
    template = make_prose(1, 2000) + ' 😀 token = "{}"\ufeff, pwd={}'
    row_with_secrets = (1, template.format("0123456789abcdef9f", "Summer2019!"))
    docs = with_conflicting_columns(documents([row_with_secrets, *edge_case_rows()]))
    masked_df = mask_secrets(docs, length_column="n_chars")
    length_check_df = masked_df.dropna(subset="n_chars").selectExpr(
        "doc_id", "n_chars = length(text)"
    )
    assert values(length_check_df, "*") == [(1, True)]
    assert masked_df.columns == docs.columns
    expected = [(1, template.format("[SECRET]", "[SECRET]")), *edge_case_rows()]
    assert values(masked_df, "doc_id", "text") == sort_rows(expected)
    assert find_secrets(masked_df).where("size(secrets) > 0").isEmpty()
    assert find_secrets(documents([]), password_words()).isEmpty()
