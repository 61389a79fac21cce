"""Tests for PII detection and redaction. All names, addresses, numbers and dates are synthetic."""

import re
import time
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markbook.llm.kernels.candidates import (
    PII_PREFILTER_PATTERN,
    PII_TYPES,
    Span,
    find_strict_spans,
    find_candidate_spans,
)
from markbook.llm.personal_data import (
    SpanModel,
    find_personal_data,
    fit_span_model,
    labelled_candidates,
    redact_personal_data,
    select_spans,
)
from markbook.llm.personal_examples import (
    generate_synthetic_example,
    generate_synthetic_examples,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sort_rows,
    make_prose,
    make_dataframe,
    values,
    with_conflicting_columns,
)

NUMBERS = ["0", "1", "1.2", "255", "256", "0000", "4111 1111", "9" * 33]
PIECES = [*NUMBERS, *"a@.+- ()é:", "b" * 33, "a@b.c", " at ", "(at)", " dot ", "::f"]
PIECES += ["Dr. ", "name:", "\n", "Ab", " Road", "weg "]
texts = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents((seed, make_prose(seed, 12)) for seed in range(200))


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(generate_synthetic_examples(corpus))


@settings(max_examples=1500, deadline=None)
@given(texts)
def test_strict_spans_match_brute_force_and_prefilter_has_no_false_negatives(text):
    assert sorted(find_strict_spans(text)) == sorted(
        brute_force.find_fixed_format_pii(text)
    )
    if any(find_strict_spans(text)) or any(find_candidate_spans(text)):
        assert pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "7",
        "a.",
        "a at ",
        "(1",
        ":",
        "+1 (",
        "Dr ",
        "A-",
        "1 Ab Road ",
        "Calle A 1 ",
    ],
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    text = unit * (200_000 // len(unit))
    list(find_strict_spans(text)), list(find_candidate_spans(text))
    assert time.process_time() - start_time < 5


def test_candidate_spans_have_high_recall_on_synthetic_pii():
    examples = [
        generate_synthetic_example(make_prose(seed, 3), Random(seed))
        for seed in range(2000)
    ]
    positives = [row for row in examples if row["kind"]]
    detected = [
        (row["kind"], row["start"], row["end"]) in find_candidate_spans(row["text"])
        for row in positives
    ]
    assert sum(detected) > 0.99 * len(detected)


def test_select_spans_keeps_strict_spans_and_resolves_overlaps_by_probability():
    accepted_spans = [
        (Span("email", 0, 8), 0.6),
        (Span("email", 2, 8), 1.0),
        (Span("phone", 9, 17), 0.7),
        (Span("ssn", 9, 20), 0.9),
    ]
    assert select_spans("é.jo@a.b 123-45-6789", accepted_spans) == [
        ("email", 0, 8, 0.6),
        ("email", 1, 8, None),
        ("ssn", 9, 20, 0.9),
    ]


def test_precision_recall_and_calibration_on_holdout_set(corpus, model):
    assert set(model.thresholds) == set(PII_TYPES)
    holdout_df = generate_synthetic_examples(corpus, examples=3000, seed=99)
    covered_expr = F.expr(
        "exists(personal_data, found -> found.start <= start AND found.end >= end)"
    )
    scanned_df = find_personal_data(holdout_df, model)
    outcomes = values(scanned_df, "kind", covered_expr, F.size("personal_data") > 0)
    for kind in PII_TYPES:
        detected = [
            is_covered for true_kind, is_covered, _ in outcomes if true_kind == kind
        ]
        assert sum(detected) > 0.93 * len(detected), kind
    false_positives = [
        has_finding for true_kind, _, has_finding in outcomes if true_kind is None
    ]
    assert sum(false_positives) < 0.06 * len(false_positives)

    labels, features = zip(
        *values(labelled_candidates(holdout_df), "label", "features")
    )
    probabilities = model.probabilities(features)
    assert probabilities.sum() == pytest.approx(sum(labels), rel=0.03)
    assert ((probabilities - labels) ** 2).mean() < 0.02


def test_redaction_depends_on_context(model):
    annotated_texts = [
        "Please call <212-555-0142> after six.",
        "Write to <jo [at] mail [dot] example> or <jo@mail.example>.",
        "She was born on <14 March 1987> in a small town.",
        "The report was published on 14 March 1987 by the club.",
        "SSN: <123-45-6789>, IBAN <DE89 3704 0044 0532 0130 00>.",
        "Mobile: <2125550142>",
        "The counter stood at 6100200300400501 when it stopped.",
        "Charge the card <6100200300400501> although a digit is wrong.",
        "Your order 2125550142 left at 12:30:05 and cost $1234567.50.",
        "Login from <2001:db8::8a2e:7334> and <192.0.2.17> with version 3.11.4.",
        "Results from 1998-2004 are in ISBN 978-3-1614-8410-0.",
    ]
    docs = documents(
        (doc_id, re.sub("[<>]", "", text))
        for doc_id, text in enumerate(annotated_texts)
    )
    assert values(
        redact_personal_data(docs, model, "*"), "doc_id", "text"
    ) == sort_rows(
        (doc_id, re.sub("<.*?>", "*", text))
        for doc_id, text in enumerate(annotated_texts)
    )


def test_names_and_street_addresses_are_fully_redacted(model):
    annotated_texts = [
        "Ask Dr. <Alba J. Quenby> or Frau <Ösel von Tarn> about it.",
        "Hello, my name is <Rin O'Harrow> and I run the club.",
        "Dear Mr <Tolliver>, thank you. Regards,\n<Ines Marsh-Oake>",
        "Dear Customer, the file name is Annual Report and it is ready.",
        "They live at <48 Larkspur Lane, Dunmoor, OH 45999> with a dog.",
        "Anschrift: <Finkenweg 12, 99999 Altdorf>.",
        "On habite au <7 rue des Mimosas> depuis mai.",
        "Vive en <Calle del Olmo, 23> desde mayo.",
        "It is 3 miles down the road, past 12 Angry Geese and Main Street.",
    ]
    docs = documents(
        (doc_id, re.sub("[<>]", "", text))
        for doc_id, text in enumerate(annotated_texts)
    )
    assert values(redact_personal_data(docs, model, "*"), "doc_id", "text") == [
        (doc_id, re.sub("<.*?>", "*", text))
        for doc_id, text in enumerate(annotated_texts)
    ]


def test_redacts_all_pii_in_lists_but_not_numeric_results(model):
    annotated_texts = [
        "Numbers <212-555-0142>, <646-555-0187>, <(718) 555-0111> were tried.",
        "Both <4111111111111111> <5500000000000004> were declined.",
        "Seen <+1 (826) 555-0181> <192.0.2.17> today.",
        "Row <123-45-6789> / <212.555.0142> ends here.",
        "The jumps were 7.31 7.45 10.2 7.02, 7.11 7.25 10.4 6.98 in 1998 2002 2006.",
    ]
    docs = documents(
        (doc_id, re.sub("[<>]", "", text))
        for doc_id, text in enumerate(annotated_texts)
    )
    assert values(redact_personal_data(docs, model, "*"), "doc_id", "text") == [
        (doc_id, re.sub("<.*?>", "*", text))
        for doc_id, text in enumerate(annotated_texts)
    ]


def test_handles_edge_case_rows(model):
    long_text = make_prose(3, 3000) + " 😀 tel. 020 7946 0958"
    docs = with_conflicting_columns(
        documents([*edge_case_rows(), (1, long_text), (1, long_text)])
    )
    findings_df = find_personal_data(docs, model).select(F.inline("personal_data"))
    trailing_span = ("phone", len(long_text) - 13, len(long_text))
    assert values(findings_df, "kind", "start", "end") == [trailing_span] * 2
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    expected = [*edge_case_rows(), *[(1, long_text[:-13] + "[PERSONAL]")] * 2]
    assert values(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert find_personal_data(documents([]), model).isEmpty()
    for rows in ([], edge_case_rows()):
        assert (
            generate_synthetic_examples(
                with_conflicting_columns(documents(rows)), examples=50
            ).count()
            == 50
        )


@pytest.mark.usefixtures("spark")
def test_detects_only_fixed_formats_without_valid_training_examples():
    schema = "text string, kind string, start int, end int"
    invalid_examples = [(None, "ip", 0, 7), ("555-0142", "phone", None, 8)]
    empty_model = fit_span_model(make_dataframe(schema, invalid_examples))
    assert empty_model == SpanModel()
    docs = documents([(1, "call 212-555-0142 or +1 212 555 0142")])
    assert values(redact_personal_data(docs, empty_model, "*"), "text") == [
        ("call 212-555-0142 or *",)
    ]


@pytest.mark.usefixtures("spark")
def test_mask_template_uses_first_pii_type_of_merged_spans():
    cases = {
        "jo@mail.example 😀 192.0.2.17": "<email> 😀 <ip>",
        "to jo@192.0.2.17.example or +1 212 555 0142.": "to <email> or <phone>.",
        "192.0.2.17+1 212 555 0142, 4111 1111 1111 1111": "<ip>, <card>",
        "no {kind} of finding": "no {kind} of finding",
    }
    redacted_df = redact_personal_data(documents(enumerate(cases)), mask="<{kind}>")
    assert values(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))
