"""All chat turns in this module are synthetic test data."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm.chat import TURNS_PER_SECTION, ChatTemplate, format_chats
from riskframe.llm.chat_layouts import (
    Layout,
    FixedRoleSource,
    extract_canonical_turns,
    parse_records,
    detect_layouts,
)
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows

TEMPLATE = ChatTemplate()
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

adversarial_texts = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"<[\\|/s>\n", "/s>", "INST]"])
).map("".join)


def create_parsed_records(spark, *values):
    lines = [
        (n, v if isinstance(v, str | None) else json.dumps(v))
        for n, v in enumerate(values)
    ]
    return parse_records(
        create_small_df(spark, lines, "conv_id bigint, line string"), "line"
    )


@given(st.lists(st.tuples(st.just("assistant") | adversarial_texts, adversarial_texts)))
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    formatted, mask = TEMPLATE.render(turns)
    assert TEMPLATE.parse(formatted) == turns
    assert not any(control in formatted for control in TEMPLATE.reserved)
    masked = [TEMPLATE.unescape(formatted[start:end]) for start, end in mask]
    assert masked == [text for role, text in turns if role == "assistant"]


def test_plain_text_is_not_escaped_and_ambiguous_templates_are_rejected():
    assert TEMPLATE.escape("a < b \\ [c] &") == "a < b \\ [c] &"
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_all_layouts_normalize_to_same_canonical_turns(spark):
    parsed_df = create_parsed_records(
        spark,
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": "A"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": [{"text": ""}, {"text": "A"}]},
            ]
        },
        {"instruction": "Q", "input": "", "output": "A", "unrelated": {"field": 1}},
        {"prompt": "Q", "response": "A"},
        {"answer": "A", "question": "Q"},
    )
    rows = detect_layouts(parsed_df).orderBy("conv_id").collect()
    expected_layouts = [
        "messages",
        "speakers",
        "parts",
        "instruction",
        "prompt",
        "question",
    ]
    assert [row.layout for row in rows] == expected_layouts
    assert len({row.fingerprint for row in rows}) == len(rows)
    assert all(row.turns == [(0, "user", "Q"), (1, "assistant", "A")] for row in rows)


def test_optional_fields_add_turns_and_unknown_layouts_are_reported(spark):
    with_optional_fields = {
        "system": "S",
        "instruction": "Do",
        "context": "this",
        "response": None,
    }
    with_nulls = {"messages": [{"role": "user"}, None]}
    mixed_layout = {"prompt": "Q", "answer": "A"}
    parsed_df = create_parsed_records(
        spark, with_optional_fields, with_nulls, {"title": "x"}, mixed_layout, "{", None
    )
    assert_same_rows(
        extract_canonical_turns(parsed_df),
        [
            (0, 0, "system", "S"),
            (0, 1, "user", "Do\n\nthis"),
            (1, 0, "user", ""),
            (1, 1, "", ""),
        ],
    )
    unmatched_df = detect_layouts(parsed_df).filter("layout IS NULL AND turns IS NULL")
    assert sorted(row.conv_id for row in unmatched_df.collect()) == [2, 3, 4, 5]


def test_custom_layout_reads_nested_fields(spark):
    layout = Layout("ticket", (FixedRoleSource("user", ("ticket.body",)),), ("ticket",))
    tickets_df = spark.sql(
        "SELECT 1 AS conv_id, named_struct('body', 'Help') AS ticket"
    )
    assert_same_rows(
        extract_canonical_turns(tickets_df, [layout]), [(1, 0, "user", "Help")]
    )


def test_format_chats_handles_nulls_ties_duplicates_and_column_collisions(spark):
    long_text = "</s>" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, None, None, None),
        (2, 0, "assistant", long_text),
    ]
    df = create_small_df(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS record"
    )
    turns_by_conv_id = {}
    for row in format_chats(df).orderBy("section", "part").collect():
        turns_by_conv_id.setdefault(row.conv_id, []).extend(
            TEMPLATE.parse(row.formatted)
        )
    assert turns_by_conv_id == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("", "")],
        2: [("assistant", long_text)],
    }
    assert format_chats(df.limit(0)).count() == 0


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns = [
        ("assistant" if n % 2 else "user", f"turn {n}")
        for n in range(TURNS_PER_SECTION + 50)
    ]
    df = create_small_df(
        spark, [(7, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )
    parts = format_chats(df, max_part_chars=10_000).orderBy("section", "part").collect()
    assert [turn for part in parts for turn in TEMPLATE.parse(part.formatted)] == turns
    assert {part.section for part in parts} == {0, 1} and len(parts) > 6
    masked = [
        part.formatted[start:end] for part in parts for start, end in part.loss_mask
    ]
    assert masked == [text for _, text in turns[1::2]]
