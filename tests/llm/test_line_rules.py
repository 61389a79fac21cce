import random

import pytest

from markbook.llm.line_rules import clean_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sort_rows,
    make_prose,
    values,
    with_conflicting_columns,
    words,
)

pytestmark = pytest.mark.usefixtures("spark")

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Synthetic lines mapped to the rule that removes each one (None if the line is kept).
LINES = {
    "Home | News | Sport | Contact": "navigation",
    "Start > Results > 2024.": "navigation",
    "  Read more... ": "navigation",
    "Copyright 2020 Example Ltd. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "A heading without a stop": "punctuation",
    "Yes. and then a long tail that never comes to an end": "punctuation",
    "BUY!! NOW!! CHEAP!! SHOES!!": "punctuation",
    "win$$$ big### today.***": "punctuation",
    'She asked: "Is it over?"\r': None,
    "它很快。": None,
    "Wow!": None,
    f"{make_prose(1, 4)} They discussed the privacy policy.": None,
    f"{make_prose(2, 4)} [1]": None,
    " ": None,
}


def test_line_is_removed_by_first_failing_rule():
    for row in clean_lines(documents(enumerate(LINES))).collect():
        failed_rules = [name for name, count in row.removed_lines.items() if count]
        assert failed_rules == ([LINES[row.text]] if LINES[row.text] else []), row.text
    combined_doc = clean_lines(documents([(1, "\n".join(LINES))])).first()
    assert combined_doc.clean_text == "\n".join(
        line for line, rule in LINES.items() if not rule
    )


def test_rejects_documents_with_over_40_percent_of_words_removed():
    texts = [
        f"{make_prose(1, 3)}\n{' '.join(words(2, n_removed))}"
        for n_removed in (0, 16, 17)
    ]
    cleaned_df = clean_lines(documents(enumerate([*texts, make_prose(3, 2)])))
    expected = [(0, 0, True), (1, 16, True), (2, 17, False), (3, 0, False)]
    assert values(cleaned_df, "doc_id", "n_lost_words", "kept") == expected


def test_metrics_match_brute_force():
    rng = random.Random(0)
    parts = ["a ", "b ", "a ", "b ", "\n", "é# ", "\t", "😀\u00a0<"]
    weights = [9, 9, 9, 9, 4, 1, 1, 1]
    rows = [
        (doc_id, "".join(rng.choices(parts, weights, k=3 * doc_id)))
        for doc_id in range(60)
    ] + edge_case_rows()
    metrics_df = clean_lines(with_conflicting_columns(documents(rows)))
    assert values(metrics_df, "doc_id", *METRIC_COLUMNS, "words") == sort_rows(
        (doc_id, *brute_force.text_measures(text), "extra") for doc_id, text in rows
    )
    assert metrics_df.where("base_failed AND kept").isEmpty()


def test_handles_custom_rules_and_empty_input():
    rules = {"shouting": lambda line: line.rlike("^[A-Z ]+$")}
    assert (
        clean_lines(documents([(1, "STOP\ngo on")]), rules).first().clean_text
        == "go on"
    )
    assert clean_lines(documents([])).isEmpty()
