"""Tests for chat normalization and templating. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from markbook.llm.chat_layouts import (
    Field,
    extract_canonical_turns,
    profile_schemas,
    find_unmatched_records,
)
from markbook.llm.chat_template import format_chats, parse_turns, extract_loss_texts
from markbook.llm.documents import TABLE_SCHEMAS
from markbook.llm.queries import chat_digests, formatted_chats
from tests.llm.corpora import (
    sort_rows,
    make_prose,
    make_dataframe,
    values,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

EXCHANGE = [("user", "Add.\n\n1 and 2"), ("assistant", "3")]
USER_PROMPT = EXCHANGE[0][1]
RECORDS = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
        "prompt": "Add.",
    },
    "message_parts": {
        "messages": [
            {
                "role": "user",
                "content": [{"text": "Add.\n\n"}, {"image": 1}, {"text": "1 and 2"}],
            },
            {"role": "assistant", "content": "3"},
        ]
    },
    "content_parts": {
        "contents": [
            {"role": "user", "parts": [{"text": USER_PROMPT}]},
            {"role": "model", "parts": [{"text": "3"}]},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": USER_PROMPT},
            {"from": "gpt", "value": "3"},
        ]
    },
    "instruction": {
        "instruction": "Add.",
        "input": "1 and 2",
        "output": "3",
        "system": None,
    },
    "task": {"instruction": USER_PROMPT, "context": "", "response": "3"},
    "completion": {"prompt": USER_PROMPT, "completion": "3", "meta": {"tags": ["sum"]}},
    "response": {"prompt": USER_PROMPT, "response": "3"},
    "question": {"question": USER_PROMPT, "answer": 3},
}


def make_records_df(rows):
    return make_dataframe("conv_id bigint, record string", rows)


@pytest.mark.usefixtures("either_scale")
def test_all_layouts_normalize_to_same_turns():
    invalid_records = [
        None,
        "",
        "{broken",
        "[1]",
        '"text"',
        '{"title": "x"}',
        '{"messages": []}',
    ]
    records_df = make_records_df(
        enumerate([*map(json.dumps, RECORDS.values()), *invalid_records])
    )
    assert values(
        extract_canonical_turns(with_conflicting_columns(records_df)), "*"
    ) == sort_rows(
        (conv_id, layout, turn, *message)
        for conv_id, layout in enumerate(RECORDS)
        for turn, message in enumerate(EXCHANGE)
    )
    reasons = ["unreadable"] * 3 + ["no_layout"] * 4
    assert values(find_unmatched_records(records_df), "record", "reason") == sort_rows(
        zip(invalid_records, reasons)
    )


def test_matches_struct_records_by_schema_and_populated_fields():
    messages_type = "array<struct<role: string, content: string>>"
    fields_ddl = f"prompt: string, completion: string, messages: {messages_type}"
    records = [
        RECORDS["completion"],
        RECORDS["messages"],
        {"messages": []},
        {"prompt": "?"},
        None,
    ]
    records_df = make_dataframe(
        f"conv_id bigint, record struct<{fields_ddl}>", enumerate(records)
    )
    assert values(
        extract_canonical_turns(records_df), "layout", "role", "text"
    ) == sort_rows(
        (layout, *message)
        for layout in ("completion", "messages")
        for message in EXCHANGE
    )
    reasons = [(2, "no_turns"), (3, "no_layout"), (4, "unreadable")]
    assert values(find_unmatched_records(records_df), "conv_id", "reason") == reasons


def test_layout_supports_deeply_nested_fields():
    record = "Deep."
    for name in reversed("abcdefg"):
        record = {name: record}
    layouts = {"deep": [Field("user", "a.b.c.d.e.f.g")]}
    turns_df = extract_canonical_turns(
        make_records_df([(1, json.dumps(record))]), layouts
    )
    assert values(turns_df, "role", "text") == [("user", "Deep.")]


@pytest.mark.parametrize("form", ["{}", "to_json({})"], ids=["struct", "json"])
def test_21_million_character_text_round_trips(spark, form):
    record_sql = form.format(
        "named_struct('prompt', '?', 'completion', repeat('ab ', 7000000 + id))"
    )
    records_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS conv_id", f"{record_sql} AS record"
    )
    digest = sha256(b"ab " * 7_000_000).hexdigest()
    assert values(chat_digests(records_df), "loss_chars", "loss_sha256") == [
        (21_000_000, digest)
    ]


def test_formatted_chats_matches_python_reference(spark, tmp_path):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    response = r"\### Assistant: </turn> é"
    rows = [
        (1, 10, "assistant", response),
        (1, 9, "user", None),
        (1, None, "assistant", "!"),
    ]
    turns_df = make_dataframe(
        TABLE_SCHEMAS["conversations"], [*rows, rows[0], (2, None, None, None)]
    )
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    transcript = "user\n\n" + f"assistant\n{response}\n" * 2 + "assistant\n!\n"
    loss_text = response * 2 + "!"
    assert values(
        formatted_chats(spark, str(tmp_path)).drop("formatted_chars"), "*"
    ) == [
        (1, 4, hash_text(transcript), len(loss_text), hash_text(loss_text)),
        (2, 1, hash_text("\n\n"), 0, hash_text("")),
    ]


def test_schema_fingerprint_depends_only_on_field_paths():
    records = [
        '{"prompt": "a", "completion": "b", "meta": {"ids": [1, 2]}}',
        '{"meta": {"ids": ["x"]}, "completion": null, "prompt": 7}',
        '{"prompt": "a", "meta": {"completion": "b"}}',
        "{broken",
    ]
    profile_df = profile_schemas(make_records_df(enumerate(records)))
    assert values(profile_df, "paths", "records", "layout") == sort_rows(
        [
            (["completion", "meta.ids[]", "prompt"], 2, "completion"),
            (["meta.completion", "prompt"], 1, None),
            ([], 1, None),
        ]
    )


def test_custom_layout_preserves_duplicates_and_null_ids():
    layouts = {
        "ticket": [Field("system", "desk", optional=True), Field("user", "ticket.body")]
    }
    record = (None, '{"desk": "Be brief.", "ticket": {"body": null}}')
    turns_df = extract_canonical_turns(make_records_df([record] * 2), layouts)
    expected = [(None, 0, "system", "Be brief."), (None, 1, "user", "")] * 2
    assert values(turns_df, "conv_id", "turn", "role", "text") == sort_rows(expected)


def test_applies_chat_template_and_loss_mask():
    rows = [(1, 1, "assistant", r"\### </turn>"), (1, 0, "user", "Hi 😀")]
    chat = format_chats(make_dataframe(TABLE_SCHEMAS["conversations"], rows)).first()
    assert (
        chat.formatted == "### user\nHi 😀</turn>\n### assistant\n\\b\\h \\e</turn>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [r"\b\h \e"]


def test_random_turns_round_trip():
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "### user\n",
        "</turn>",
        "</turn>\n",
        *"bhen\n😀\ufeff<",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def random_role() -> str | None:
        return rng.choice(["user", "assistant", "assistant", random_text(), None])

    rows = [
        (i % 30 or None, rng.choice([*range(6), None]), random_role(), random_text())
        for i in range(300)
    ]
    rows += [
        *rows[:20],
        (40, 0, "assistant", None),
        (41, 0, "assistant", make_prose(1, 3000)),
    ]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    formatted_col = F.col("formatted")
    chats_df = format_chats(
        with_conflicting_columns(make_dataframe(TABLE_SCHEMAS["conversations"], rows))
    ).select(
        "conv_id",
        parse_turns(formatted_col),
        extract_loss_texts(formatted_col, F.col("loss_spans")),
    )
    assert {
        conv_id: (turns, loss_texts)
        for conv_id, turns, loss_texts in chats_df.collect()
    } == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in expected.items()
    }


def test_empty_input_returns_no_chats():
    assert format_chats(extract_canonical_turns(make_records_df([]))).isEmpty()
