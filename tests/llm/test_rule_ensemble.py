import math

import pytest
from pyspark.sql import functions as F

from markbook.llm.rule_ensemble import (
    Bound,
    RuleEnsemble,
    TrainingConfig,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
    text_statistics,
    tree_paths,
)
from markbook.llm.trees import Node
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    make_prose,
    make_dataframe,
    values,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_labels_df(rows):
    return make_dataframe("doc_id bigint, label int", rows)


def sample_text(doc_id: int) -> str:
    """Generate prose, deliberately corrupted for two out of every five document IDs."""
    text = make_prose(doc_id, 3 + doc_id % 11)
    corrupted_texts = {0: text.replace(" ", "$$ "), 1: text.upper().replace(" ", "!! ")}
    return corrupted_texts.get(doc_id % 5, text)


def test_tree_paths_yields_one_rule_per_non_root_node():
    leaf = Node(-1, 0, -1, -1, 1)
    left = [Node(0, 1e-4, 2, 3, 0), leaf, leaf]
    right = [Node(1, 0.5, 5, 6, 0), leaf, leaf]
    assert list(tree_paths([Node(0, 5, 1, 4, 0), *left, *right], ["x", "y"])) == [
        (Bound("x", up_to=5),),
        (Bound("x", up_to=1e-4),),
        (Bound("x", 1e-4, 5),),
        (Bound("x", 5),),
        (Bound("x", 5), Bound("y", up_to=0.5)),
        (Bound("x", 5), Bound("y", 0.5)),
    ]


def test_rules_compile_to_logistic_score():
    weights = {
        (Bound("words", 1, 3),): 2.0,
        (Bound("words", 2), Bound("digit_share", 0)): -4.0,
    }
    texts = [None, "a", "a b", "a b 3", "a b c d"]
    scored_df = score_quality(documents(enumerate(texts)), RuleEnsemble(-1.0, weights))
    assert values(scored_df, "doc_id", "score", "predicted") == [
        (doc_id, pytest.approx(1 / (1 + math.exp(-logit))), int(logit > 0))
        for doc_id, logit in enumerate([-1, -1, 1, -3, -1])
    ]


def test_sparse_ensemble_classifies_holdout_documents():
    docs = with_conflicting_columns(
        documents([(i, sample_text(i)) for i in range(300)] + edge_case_rows())
    )
    labels = [(i, int(i % 5 > 1)) for i in range(200)] * 2 + [
        (None, 0),
        (250, None),
        (5000, 0),
    ]
    ensemble = fit_rule_ensemble(
        docs, make_labels_df(labels), TrainingConfig(max_examples=150)
    )
    assert 0 < len(ensemble.weights) < 40 and " if " in str(ensemble)

    filtered_df = drop_low_quality(docs, ensemble)
    assert filtered_df.columns == docs.columns
    holdout_rows = values(
        filtered_df.where("doc_id BETWEEN 200 AND 299"), "doc_id", "score"
    )
    assert holdout_rows == [(i, "extra") for i in range(200, 300) if i % 5 > 1]

    scores = values(score_quality(docs, ensemble), "text", "score")
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    for text, score in scores:
        stats = brute_force.text_statistics(text)
        matching_rules = (
            r
            for r in ensemble.weights
            if all(low < stats[name] <= high for name, low, high in r)
        )
        logit = ensemble.intercept + sum(map(ensemble.weights.get, matching_rules))
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_text_statistics_match_brute_force():
    texts = [*map(sample_text, range(10)), 'No no no!"\n \nNo no no!"\n1 2 #3']
    docs = documents([*enumerate(texts), *edge_case_rows()]).fillna("")
    for text, stats in values(docs, "text", text_statistics(F.col("text"))):
        assert stats.asDict() == pytest.approx(brute_force.text_statistics(text))


@pytest.mark.parametrize(
    ("known", "score"),
    [
        ([], 1),
        ([(1, 1)], 1),
        ([(1, 0)], 0),
        ([(1, 0), (2, 1)], 0.5),
        ([(1, 0), (1, 1)], 0.5),
    ],
)
def test_uninformative_training_data_yields_constant_score(known, score):
    docs = documents([(1, "The same."), (2, "The same.")])
    ensemble = fit_rule_ensemble(docs, make_labels_df(known))
    assert (
        values(score_quality(docs, ensemble), "score") == [(pytest.approx(score),)] * 2
    )
    assert score_quality(documents([]), ensemble).isEmpty()
