import pytest

from markbook.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    build_inverted_index,
)
from markbook.llm.documents import TABLE_SCHEMAS
from markbook.scaling.scratch import staged
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sort_rows,
    make_prose,
    make_dataframe,
    values,
    with_conflicting_columns,
    words,
)

QUESTION = words(1, 16)
ITEMS = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[4:14])),
    (3, "Émile wrote it"),
    (4, "la " * 12),
    (5, "unique"),
    (None, "nobody owns this"),
    (6, None),
    (7, "?!"),
    (8, "never seen words"),
]
ROWS = [
    (1, f"{make_prose(2, 3)} {' '.join(QUESTION)}. {make_prose(3, 2)}"),
    (2, ",\n".join(QUESTION[:10]).encode().upper().decode()),
    (3, " ".join(QUESTION[:9])),
    (4, " ".join([*QUESTION[:5], "um", *QUESTION[5:8], "er", *QUESTION[8:11]])),
    (5, " ".join(reversed(QUESTION))),
    (6, "So Émile WROTE it, but émile wrote it too."),
    (7, "la " * 9 + "di " + "la " * 30),
    (8, "UNIQUE"),
    (8, "uniquely"),
    (None, "Nobody owns this."),
    (9, f"{make_prose(4, 2000)} unique"),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_dataframe(TABLE_SCHEMAS["benchmark"], ITEMS)


@pytest.fixture(scope="module")
def postings(spark):
    return staged(build_inverted_index(documents(ROWS)))


@pytest.mark.parametrize(
    "search", [MatchConfig(), MatchConfig(slop=2), MatchConfig(4, 1, rarest_terms=3)]
)
def test_contamination_matches_brute_force(benchmark, postings, search):
    result_df = find_contamination(
        with_conflicting_columns(documents(ROWS)), benchmark, search, postings
    )
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        (
            doc_id,
            *brute_force.contamination(text, ITEMS, search.window_words, search.slop),
        )
        for doc_id, text in ROWS
    )


def test_proximity_match_spans_inserted_words(benchmark, postings):
    result = find_contamination(
        documents(ROWS[3:4]), benchmark, MatchConfig(slop=2), postings
    ).first()
    assert [tuple(match) for match in result.matches] == [(0, 12, [10]), (1, 13, [10])]


def test_drop_contaminated_preserves_clean_rows(benchmark):
    docs = with_conflicting_columns(documents(ROWS))
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text", "matches") == sort_rows(
        (*row, "extra")
        for row in ROWS
        if not brute_force.contamination(row[1], ITEMS)[1]
    )


def test_handles_empty_inputs(benchmark):
    assert find_contamination(documents([]), benchmark).isEmpty()
    assert drop_contaminated(documents(ROWS), benchmark.limit(0)).count() == len(ROWS)
