from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markbook.llm.importance import (
    SamplingConfig,
    FeatureConfig,
    sample_documents,
    fit_importance,
    resample,
    with_importance_weights,
)
from markbook.llm.kernels import ngram_table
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

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aB1é ,_\n\0\x7f\xa0\x85")), st.integers(1, 4), st.integers(1, 12)
)
def test_blocks_yield_each_ngram_occurrence_once(texts, max_words, block_bytes):
    blocks = ngram_table.iter_ngram_occurrences(
        pa.array(texts, pa.string()), max_words, block_bytes
    )
    actual = Counter(
        pair for block in blocks for pair in zip(block.rows, block.ngrams, strict=True)
    )
    assert actual == Counter(
        (row, ngram)
        for row, text in enumerate(texts)
        for ngram in brute_force.ngrams(text, max_words)
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_distinct_ngrams_get_unique_slots_despite_hash_collisions(
    colliding, monkeypatch
):
    if colliding:
        monkeypatch.setattr(
            ngram_table.xxhash, "xxh64_intdigest", lambda ngram: 2**64 - len(ngram)
        )
    ngrams = [word.encode() for word in words(1, 300) * 2]
    table = ngram_table.NgramTable(ngrams, 97)
    counts = Counter(ngrams)
    assert len(set(table.slots)) == len(counts)
    assert table.counts[table.slots].tolist() == [counts[ngram] for ngram in ngrams]
    assert table.buckets[table.slots].tolist() == [
        crc32(ngram) % 97 for ngram in ngrams
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "targets", [[make_prose(7, 30), None, ""] * 2, []], ids=["odd", "none"]
)
def test_ranks_match_brute_force_with_edge_cases(targets):
    rows = [
        (seed, make_prose(seed, 1 + seed % 6)) for seed in range(80)
    ] + edge_case_rows()
    docs = with_conflicting_columns(documents(rows))
    feature_config = FeatureConfig(2, buckets=500, block_bytes=999)
    model = fit_importance(docs, documents(enumerate(targets)), feature_config)
    ranked_df = sample_documents(
        with_importance_weights(docs, model), SamplingConfig(percent=90)
    )
    expected = brute_force.importance_ranks(rows, targets, 2, 500, percent=90)
    assert values(ranked_df, *RESULT_COLUMNS, "_id") == sort_rows(
        (*row, "extra") for row in expected
    )


@pytest.mark.usefixtures("spark")
def test_score_ties_are_broken_by_lowest_doc_id():
    def sample_with_weight(weight_expr: str):
        weighted_df = input_df.selectExpr(
            "doc_id", "20 AS n_words", f"{weight_expr} AS weight"
        )
        return sample_documents(weighted_df, SamplingConfig(percent=75))

    input_df = documents([(3,), (None,), (-1,), (2,)])
    input_df = sample_with_weight("0")
    expected = [(-1, 0, 1), (2, 0, 2), (3, 0, 3), (None, 0, None)]
    assert values(sample_with_weight("-score"), "doc_id", "score", "rank") == expected


@pytest.mark.usefixtures("spark")
def test_resample_selects_documents_similar_to_target():
    rows = [
        (doc_id, make_prose(doc_id, 4) + " track and field" * 9 * (doc_id < 5))
        for doc_id in range(58)
    ]
    docs = with_conflicting_columns(documents(rows + rows[:1] + [(99, None)]))
    sampled_df = resample(
        docs,
        documents([(1, "Track and field! " * 900)]),
        draw=SamplingConfig(percent=11),
    )
    assert sampled_df.columns == docs.columns
    assert values(sampled_df, "doc_id", "text") == sort_rows(rows[:5] + rows[:1])
    assert resample(documents([]), docs).isEmpty()


@pytest.mark.usefixtures("spark")
def test_resample_returns_ranked_rows_with_original_column_values():
    rows = [(i % 30, make_prose(i % 30, 3)) for i in range(90)] + edge_case_rows()
    docs = documents((*row, "en", f"source {i}") for i, row in enumerate(rows))
    targets = [make_prose(7, 30)]
    sampled_df = resample(
        docs, documents(enumerate(targets)), draw=SamplingConfig(percent=50)
    )
    ranks = brute_force.importance_ranks(rows, targets, percent=50)
    assert values(sampled_df, "doc_id") == sort_rows(
        (row[0],) for row in ranks if row[-1]
    )
    sampled_rows = values(sampled_df, "source", "doc_id", "text")
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert all(
        rows[int(source.split()[1])] == tuple(row) for source, *row in sampled_rows
    )


@pytest.mark.usefixtures("spark")
def test_sample_size_is_exact_with_duplicate_rows():
    docs = documents([(None, make_prose(1, 3))] * 40).repartition(3)
    assert resample(docs, documents([]), draw=SamplingConfig(percent=33)).count() == 13


def test_sampling_is_proportional_to_importance(spark):
    # Weights are log ratios in thousandths, so 1099 (about 1000 * ln 3) is three times as important as 0.
    columns = "id AS doc_id", "20 AS n_words", "id % 2 * 1099 AS weight"
    weighted_df = spark.range(200_000).selectExpr(*columns)
    sampled_df = sample_documents(weighted_df, SamplingConfig(percent=2)).dropna(
        subset="rank"
    )
    counts = dict(sampled_df.groupBy("weight").count().collect())
    assert sum(counts.values()) == 4000
    assert counts[1099] / counts[0] == pytest.approx(3, rel=0.1)
