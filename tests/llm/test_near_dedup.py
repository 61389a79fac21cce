import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from markbook.llm.kernels.hyperminhash import compute_registers, hash_shingles
from markbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    estimated_jaccard,
    find_near_duplicates,
)
from markbook.session import temporary_setting
from markbook.settings import TILE_ROWS
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sort_rows,
    make_dataframe,
    values,
    with_conflicting_columns,
    words,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("00000011" + "0001" + "1010101010" + "1" * 42, 2)
    (registers,) = compute_registers(
        [np.array([min_hash, min_hash + (1 << 55)], np.uint64)]
    )
    assert registers[3] == (3 + 1) << 10 | 0b1010101010
    assert set(np.delete(registers, 3)) == {-registers[3]}
    assert not compute_registers([hash_shingles(b" ", 5)]).any()


@pytest.mark.parametrize(("size", "shared"), [(40, 30), (3000, 2400), (3000, 0)])
def test_jaccard_estimate_is_unbiased(size, shared):
    def make_sketch_pair(seed):
        hashes = np.random.default_rng(seed).integers(
            0, 2**64, 2 * size - shared, np.uint64
        )
        registers = compute_registers([np.sort(hashes[:size]), np.sort(hashes[-size:])])
        return [{"size": size, "registers": row} for row in registers.tolist()]

    sketch_schema = "struct<size: bigint, registers: array<smallint>>"
    pairs_df = make_dataframe(
        f"a {sketch_schema}, b {sketch_schema}", map(make_sketch_pair, range(100))
    )
    mean = pairs_df.agg(F.avg(estimated_jaccard(F.col("a"), F.col("b")))).first()[0]
    assert mean == pytest.approx(shared / (2 * size - shared), rel=0.02, abs=0.0005)


def apply_random_edits(
    tokens: list[str], rng: random.Random, n_edits: int
) -> list[str]:
    tokens = list(tokens)
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 2)] = words(
            rng.getrandbits(30), rng.randint(0, 2)
        )
    return tokens


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus of hard cases for near-duplicate detection.

    Includes a large cluster near the similarity threshold, a chain of successively edited texts,
    and texts that share a passage.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(words(1, 120), rng, rng.randint(1, 6)) for _ in range(120)
    ]
    texts.append(words(2, 100))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [words(3, 60) + words(100 + i, rng.randint(6, 40)) for i in range(80)]
    texts += [words(4, 30)] * 40 + [words(5, 7), words(5, 8), words(6, 6), words(6, 7)]
    corpus = [
        *map(" ".join, texts),
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    rng.shuffle(corpus)
    return list(enumerate(corpus))


@pytest.mark.usefixtures("either_scale")
def test_groups_match_brute_force():
    rows = make_adversarial_corpus()
    groups_df = find_near_duplicates(documents(rows))
    assert values(groups_df, "*") == sort_rows(brute_force.near_duplicate_groups(rows))


def test_templated_page_groups_match_brute_force(spark):
    rng = random.Random(1)
    blocks = [words(seed, 12) for seed in range(16)]

    def make_page() -> str:
        return " ".join(
            word for block in blocks for word in [*block[:9], rng.choice(block[9:])]
        )

    rows = [(doc_id, make_page()) for doc_id in range(400)]
    expected = brute_force.near_duplicate_groups(rows)
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 200
    with temporary_setting(spark, TILE_ROWS.name, "40"):
        assert values(find_near_duplicates(documents(rows)), "*") == sort_rows(expected)


def test_finds_duplicate_pair_when_neither_document_is_a_pivot():
    passage = words(1, 200)
    longer_texts = [passage + words(2, 150) + words(seed, 3) for seed in range(10, 16)]
    rows = list(enumerate(map(" ".join, [*longer_texts, passage[:-9], passage[9:]])))
    groups_df = find_near_duplicates(
        documents(rows), SimilarityConfig(band_registers=1)
    )
    assert values(groups_df, "*") == sort_rows(brute_force.near_duplicate_groups(rows))


def test_keeps_one_row_per_duplicate_group():
    text = " ".join(words(1, 50))
    docs = with_conflicting_columns(
        documents([(None, text), (7, f"{text} more"), (8, text), *edge_case_rows()])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(
        {(7, f"{text} more"), *edge_case_rows()}
    )
    groups = values(find_near_duplicates(docs), "doc_id", "component_id", "kept")
    assert len(groups) == docs.count()
    assert (None, 7, False) in groups and groups.count((905, 905, True)) == 2


def test_handles_empty_input():
    assert find_near_duplicates(documents([])).isEmpty()
