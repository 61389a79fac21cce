import io
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from markbook.llm.kernels import encoder as encoder_module
from markbook.llm.kernels.encoder import CachingEncoder
from markbook.llm.kernels.seekable import TokenFileReader, TokenFileWriter
from markbook.llm.token_store import TokenStore
from markbook.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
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

WORD_PIECES = "word_bpe_49k.json"
CHARACTERS = "ab Z.,#!'\n\t1é語Σİ😀\u00a0\u2003\u3000\u0301\x85\x1c\x7f"
FRAGMENTS = [*CHARACTERS, "'s", "  ", "<|endoftext|>"]


def encode_texts(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("file_name", [WORD_PIECES, "byte_bpe_50k.json"])
def test_caching_encoder_matches_full_text_tokenization(file_name, monkeypatch):
    monkeypatch.setattr(encoder_module, "_CACHE_BYTES", 5000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    encoder = CachingEncoder(tokenizer.to_str(), literal_specials=False)
    assert encoder.cuts_texts

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_matches_tokenizer()
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    rng = random.Random(0)
    text = " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(20_000)
    )
    assert encode_texts(encoder, [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_unsupported_pre_tokenizer_disables_text_splitting():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = CachingEncoder(tokenizer.to_str(), literal_specials=True)
    assert not encoder.cuts_texts
    assert encode_texts(encoder, ["One.\ntwo"]) == [tokenizer.encode("One.\ntwo").ids]
    assert 50256 not in encode_texts(encoder, ["<|endoftext|>"])[0]


def test_single_byte_corruption_never_returns_wrong_data():
    contents = [
        np.arange(start, start + 40, dtype="<u2").tobytes() for start in (0, 500)
    ]
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=2, level=3)
    for doc_id, content in zip((7, None), contents):
        writer.add(doc_id, content)
    writer.finish()
    for offset in range(stream.tell()):
        corrupted = bytearray(stream.getvalue())
        corrupted[offset] ^= 0x04
        try:
            reader = TokenFileReader(io.BytesIO(corrupted))
            actual = reader.doc_ids, [
                reader.read(frame).tobytes() for frame in range(2)
            ]
        except ValueError:
            continue
        assert actual == ([7, None], contents)


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_path(WORD_PIECES), end_id=2)


def token_files(folder: Path) -> list[Path]:
    return sorted((folder / "tokens").iterdir())


def test_round_trip_orders_documents_by_id(spark, encoder, tmp_path):
    rows = [
        (doc_id * 7 % 40, make_prose(doc_id, 5)) for doc_id in range(40)
    ] + edge_case_rows()
    store = TokenStore(spark, str(tmp_path / "to kens"))
    store.write(with_conflicting_columns(documents(rows)), encoder, file_tokens=1500)
    stored = sorted(store.read().collect(), key=lambda row: row.start)

    expected_ids = brute_force.token_ids(
        (text for _, text in rows), WORD_PIECES, end_id=2
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in stored) == sort_rows(
        (row[0], token_ids) for row, token_ids in zip(rows, expected_ids)
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_doc_ids, None, None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    # Any zstd decoder can decompress the files, concatenated in name order, to the raw token IDs.
    files = token_files(tmp_path / "to kens")
    compressed = io.BytesIO(b"".join(file.read_bytes() for file in files))
    raw = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 3
    uint32_ids = np.frombuffer(raw, "<u2").astype("<u4")
    assert uint32_ids.tobytes() == b"".join(row.token_ids for row in stored)


def test_reads_only_requested_frames_from_indexed_files(spark, encoder, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents((doc_id, make_prose(doc_id, 5)) for doc_id in range(9)), encoder
    )
    expected = values(store.read().where("doc_id IN (1, 8)"), "*")
    first_file = token_files(tmp_path)[0]
    first_file.write_bytes(b"\0" * 8 + first_file.read_bytes()[8:])
    first_file.with_name("0000000-00000-lostattempt.zst").write_bytes(b"half a file")

    requested_ids_df = make_dataframe(
        "doc_id bigint", [(1,), (8,), (8,), (99,), (None,)]
    )
    assert values(store.read(requested_ids_df), "*") == expected
    with pytest.raises(Exception, match="frame 0 is damaged"):
        store.read().collect()


def test_empty_store_is_readable_and_rejects_overwrite(spark, encoder, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents([]), encoder)
    assert store.read().isEmpty()
    with pytest.raises(FileExistsError):
        store.write(documents([]), encoder)
