import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markbook.llm.kernels.induced_sort import compute_permuted_lcp, build_suffix_array
from markbook.llm.suffix_dedup import remove_repeated_strings
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sort_rows,
    make_prose,
    values,
    with_conflicting_columns,
)

units = st.lists(st.integers(1, 3), max_size=6) | st.lists(
    st.integers(1, 300), max_size=12
)
repetitive = st.lists(st.tuples(units, st.integers(1, 6)), max_size=12)


@settings(max_examples=400, deadline=None)
@given(repetitive, st.integers(1, 2))
def test_suffix_array_and_lcp_match_naive_sort(parts, copies):
    symbols = [symbol for unit, count in parts for symbol in unit * count] * copies + [
        0
    ]
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    predecessors, plcp = compute_permuted_lcp(text, suffix_array)
    for start in range(len(symbols) - 1):
        assert plcp[start] == len(
            commonprefix([symbols[start:], symbols[predecessors[start] :]])
        )


def assert_equals_brute_force(rows, length, **options):
    cleaned_df = remove_repeated_strings(
        with_conflicting_columns(documents(rows)), length, **options
    )
    actual = values(
        cleaned_df, "doc_id", "n_removed", F.size("removed_spans"), "kept_bytes"
    )
    expected = brute_force.remove_repeated_substrings(
        [text for _, text in rows], length
    )
    assert actual == sort_rows((row[0], *result) for row, result in zip(rows, expected))


@pytest.mark.usefixtures("spark")
def test_handles_shared_passages_duplicates_overlaps_and_edge_cases():
    passage = "".join(random.Random(1).choices("abcdef", k=400))
    long_text = make_prose(5, 2200)
    texts = [
        f"<{passage}>",
        f"({passage})",
        f"[{passage[:399]}]",
        passage[:200],
        passage[200:],
        "x" * 400,
        "y" * 401,
        "ab" * 201,
        "é" + "語" * 134 + "ä",
        long_text,
        long_text[60_000:140_000],
        *[make_prose(6, 8)] * 5,
    ]
    assert_equals_brute_force([*enumerate(texts), *edge_case_rows()], 400)
    assert remove_repeated_strings(documents([])).isEmpty()


@pytest.mark.usefixtures("either_scale")
def test_finds_all_duplicates_when_passage_overflows_shard():
    rng = random.Random(2)

    def make_random_text(size: int) -> str:
        return "".join(rng.choices("abé", k=size))

    passage = make_random_text(30)
    texts = [
        make_random_text(40) + passage[rng.randrange(12) :] + make_random_text(40)
        for _ in range(150)
    ]
    assert_equals_brute_force(list(enumerate(texts)), 32, shard_bytes=300)
