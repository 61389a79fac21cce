import random
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from markbook.llm.sentence_dedup import remove_repeated_spans, split_sentences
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


def test_sentence_splitting_is_lossless():
    expected = [
        '\n He said "Go!" ',
        "It cost 3.50 euros...\n\n",
        "A title\n",
        "好。",
        "The end",
    ]
    sentences_df = documents([(1, "".join(expected))]).select(
        split_sentences(F.col("text"))
    )
    assert sentences_df.first()[0] == expected


@pytest.mark.usefixtures("either_scale")
def test_deduplication_matches_sequential_reference():
    rng = random.Random(0)
    sentence_pool = [make_prose(seed, 1) + " " for seed in range(3)] + ["Yes. ", "No. "]
    sentence_pool += [" ".join(words(count, count)) + ". " for count in (20, 35)]
    weights = [9, 2, 2, 8, 4, 2, 1]
    texts = {
        doc_id: rng.choices(sentence_pool, weights, k=doc_id % 12)
        for doc_id in range(80)
    }
    seen, expected = set(), []
    for doc_id, sentences in texts.items():
        duplicate_indices = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = "".join(sentences[start:end]).strip().encode()
            if end - start == 3 or (end - start < 3 and len(span) >= 200):
                if span in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        removed_indices = set()
        for is_duplicate, indices in groupby(
            range(len(sentences)), duplicate_indices.__contains__
        ):
            span_indices = list(indices)
            if (
                is_duplicate
                and sum(len(sentences[i].encode()) for i in span_indices) >= 50
            ):
                removed_indices.update(span_indices)
        clean_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        expected.append(
            (
                doc_id,
                clean_text,
                len(removed_indices),
                len("".join(sentences)) - len(clean_text),
            )
        )

    docs = documents((doc_id, "".join(texts[doc_id])) for doc_id in reversed(texts))
    columns = "doc_id", "text", "n_removed_sentences", "n_removed_chars"
    assert values(remove_repeated_spans(docs), *columns) == sort_rows(expected)


def test_deduplicates_single_long_sentences_but_not_short_spans():
    long_sentence = " ".join(words(1, 51)) + "."
    template = f"Yes. No. Why? {{}} {long_sentence}"
    first = template.format(make_prose(2, 1))
    second = template.format(make_prose(3, 1))
    passage = make_prose(4, 3)
    rows = [(1, first), (2, second), (None, passage.replace(". ", ".\n")), (3, passage)]
    assert values(
        remove_repeated_spans(documents(rows)), "doc_id", "text"
    ) == sort_rows(
        [(1, first), (2, second.removesuffix(long_sentence)), (None, ""), (3, passage)]
    )


def test_edge_case_rows_are_unchanged():
    cleaned_df = remove_repeated_spans(
        with_conflicting_columns(documents(edge_case_rows()))
    )
    assert values(
        cleaned_df, "doc_id", "text", "n_removed_chars", "removed"
    ) == sort_rows((*row, 0, "extra") for row in edge_case_rows())
    assert remove_repeated_spans(documents([])).isEmpty()
