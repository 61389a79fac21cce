from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markbook.llm.kernels.round_robin import turns
from markbook.llm.packing import Mixture, assemble_sequences, pack_documents
from markbook.llm.queries import packing_encoder
from markbook.session import temporary_setting
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    make_prose,
    values,
    with_conflicting_columns,
)

SOURCES = ["web"] * 6 + ["books"] * 3 + ["code"]
ROWS = [
    (doc_id, make_prose(doc_id, 1 + doc_id % 7), "xx", SOURCES[doc_id % 10])
    for doc_id in range(120)
]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(1, 40)), min_size=1, max_size=7),
    st.integers(1, 24),
    st.sampled_from([1, 5, 20]),
)
def test_per_queue_schedules_match_sequential_round_robin(
    queues, window_size, packet_size
):
    backlogs, weights = zip(*queues)
    quanta = [
        float(np.float32(window_size * weight / sum(weights))) for weight in weights
    ]
    schedule = []
    for queue, backlog in enumerate(backlogs):
        offsets = np.arange(0, backlog, 13)
        sizes = np.minimum(13, backlog - offsets)
        slices = turns(
            offsets, sizes, np.full(len(offsets), quanta[queue]), packet_size
        )
        assert (offsets[slices.whole] + slices.start + slices.length).tolist() == [
            *slices.length.cumsum()
        ]
        schedule += [
            (round_number, queue)
            for round_number in np.repeat(slices.number, slices.length)
        ]
    expected_order = brute_force.round_robin_order(backlogs, quanta, packet_size)
    assert [queue for _, queue in sorted(schedule)] == expected_order


@pytest.fixture(scope="module")
def encoder(spark):
    return packing_encoder(spark)


def tokens_by_sequence(segments) -> list[Counter]:
    """Return each sequence's token counts by source, asserting that its segments are contiguous."""
    sequences = defaultdict(Counter)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequences[segment.sequence_id].total()
        sequences[segment.sequence_id][segment.source] += segment.length
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


def test_packs_each_token_exactly_once_into_full_sequences(encoder):
    rows = ROWS + edge_case_rows()
    packed_df = pack_documents(with_conflicting_columns(documents(rows)), encoder, 256)
    segments = packed_df.collect()
    expected_ids = brute_force.token_ids(
        (row[1] for row in rows), "byte_bpe_50k.json", end_id=1
    )

    def unpack_tokens(doc_id, token_bytes, n_doc_tokens, start=0):
        return [
            (doc_id, n_doc_tokens, *token)
            for token in enumerate(np.frombuffer(token_bytes, "<u4"), start)
        ]

    assert Counter(
        token
        for s in segments
        for token in unpack_tokens(s.doc_id, s.token_ids, s.doc_tokens, s.start)
    ) == Counter(
        token
        for row, ids in zip(rows, expected_ids)
        for token in unpack_tokens(row[0], ids, len(ids) // 4)
    )
    assert {sequence.total() for sequence in tokens_by_sequence(segments)[:-1]} == {256}

    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.token_ids for row in sequences) == b"".join(
        s.token_ids for s in sorted_segments
    )


def test_sequences_match_corpus_mixture_regardless_of_partitioning(spark, encoder):
    packed_df = pack_documents(documents(ROWS), encoder, 200)
    sequences = tokens_by_sequence(packed_df.collect())
    tokens_by_source = sum(sequences, Counter())
    for sequence in sequences[:-1]:
        for source, n_tokens in tokens_by_source.items():
            assert sequence[source] == pytest.approx(
                200 * n_tokens / tokens_by_source.total(), abs=3
            )
    expected = values(packed_df, "*")
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "37"):
        assert (
            values(pack_documents(documents(ROWS).repartition(5), encoder, 200), "*")
            == expected
        )


@pytest.mark.parametrize("packet", [1, 16])
def test_tracks_deficit_per_source_with_1000_sources(encoder, packet):
    names = [None, *(f"site{i:03}" for i in range(999))]
    sources = names + ["site007"] * 500
    docs = documents(
        (doc_id, make_prose(doc_id, 1 + doc_id % 3), "xx", name)
        for doc_id, name in enumerate(sources)
    )
    segments = pack_documents(docs, encoder, 200, Mixture(packet=packet)).collect()
    tokens_by_source = sum(tokens_by_sequence(segments), Counter())
    backlogs = [tokens_by_source[name] for name in names]
    quanta = [backlog / sum(backlogs) * 200 for backlog in backlogs]
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    assert [
        segment.source for segment in sorted_segments for _ in range(segment.length)
    ] == [
        names[queue]
        for queue in brute_force.round_robin_order(backlogs, quanta, packet)
    ]


def test_configured_share_applies_until_source_is_exhausted(encoder):
    packed_df = pack_documents(
        documents(ROWS), encoder, 200, Mixture({"code": 0.5, "absent": 0.1})
    )
    code_counts = [
        sequence["code"] for sequence in tokens_by_sequence(packed_df.collect())
    ]
    n_at_quota = sum(code_counts) // 100
    assert (
        n_at_quota > 5
        and code_counts[:n_at_quota] == [pytest.approx(100, abs=2)] * n_at_quota
    )
    assert not any(code_counts[n_at_quota + 1 :])
    with pytest.raises(ValueError, match="at most 1"):
        Mixture({"code": 0.7, "web": 0.7})


def test_handles_empty_input(encoder):
    assert pack_documents(documents([]), encoder).isEmpty()
