import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markbook.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    find_split_points,
    restore_text,
)
from markbook.llm.kernels.fenwick import FenwickTree
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sort_rows,
    make_prose,
    values,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
text_and_draws = st.tuples(
    st.text("aZ@[`{ 1é語😀\n"), st.integers(0, 99), st.integers(0, 99)
)


@given(st.lists(st.integers(0, 4), min_size=1, max_size=70))
def test_fenwick_tree_computes_prefix_sums_and_locates_blocks(counts):
    tree = FenwickTree(np.array([counts]).T)
    prefix_sums = [0, *accumulate(counts)]
    assert tree.totals(np.arange(len(prefix_sums)))[:, 0].tolist() == prefix_sums
    limits = np.arange(prefix_sums[-1] + 2)
    blocks, block_offsets = tree.descend(0, limits)
    assert blocks.tolist() == [
        sum(total <= limit for total in prefix_sums[1:]) for limit in limits
    ]
    assert block_offsets[:, 0].tolist() == [prefix_sums[block] for block in blocks]


@settings(max_examples=300, deadline=None)
@given(st.lists(text_and_draws, min_size=1), st.integers(1, 9))
def test_split_points_align_with_unit_boundaries_for_any_block_size(rows, block_bytes):
    batch = pa.record_batch(list(map(list, zip(*rows))), ["text", "first", "second"])
    for (text, *draws), actual in zip(
        rows, find_split_points(batch, block_bytes).to_pylist(), strict=True
    ):
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        low, high = sorted(draw % (len(units) + 1) for draw in draws)
        parts = ["".join(units[:low]), "".join(units[low:high])]
        byte_lengths = [len(part.encode()) for part in parts]
        assert list(actual.values()) == [len(units), *byte_lengths, *map(len, parts)]


@pytest.mark.usefixtures("spark")
def test_infilling_matches_brute_force_and_round_trips_with_edge_cases():
    texts = ["<P>", "a <M> b", "x" * 5000, *["<<S<PM>>"] * 40, *["a"] * 20]
    rows = [
        *enumerate(texts + [make_prose(seed, 3) for seed in range(100)]),
        *edge_case_rows(),
    ]
    infilled_df = fill_in_middle(with_conflicting_columns(documents(rows)))
    restored_text = restore_text(F.col("output"), F.col("form"))
    assert values(
        infilled_df, "doc_id", "text", *RESULT_COLUMNS, restored_text, "cuts"
    ) == sort_rows(
        (*row, *brute_force.infill_document(*row), row[1] or "", "extra")
        for row in rows
    )
    assert {form for (form,) in values(infilled_df, "form")} == {"plain", "psm", "spm"}
    assert values(fill_in_middle(documents([])), *RESULT_COLUMNS) == []


@pytest.mark.usefixtures("spark")
def test_rates_and_seed_are_configurable():
    docs = documents((seed, make_prose(seed, 3)) for seed in range(30))
    first_df, second_df = (
        fill_in_middle(docs, InfillingConfig(100, 100, seed)) for seed in (1, 2)
    )
    assert set(values(first_df, "form")) == {("spm",)}
    assert values(first_df, "output") != values(second_df, "output")
    assert set(values(fill_in_middle(docs, InfillingConfig(percent=0)), "form")) == {
        ("plain",)
    }
