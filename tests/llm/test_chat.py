"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import array_size, col, lit, parse_json, regexp_count

from tallyhouse.frames import create_literal_df
from tallyhouse.llm.chat_layouts import (
    LAYOUTS,
    MessagesSpec,
    TurnSpec,
    normalize_turns,
    layout_fingerprints,
    group_turns_into_records,
)
from tallyhouse.llm.chat_template import CHATML, ChatTemplate, format_chats
from tallyhouse.llm.queries import digest_conversations
from tests.llm import plain
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"


def turns(*pairs: tuple, keys: tuple[str, str] = ("role", "text")) -> list[dict]:
    return [dict(zip(keys, pair, strict=True)) for pair in pairs]


def messages(*pairs: tuple) -> list[dict]:
    return turns(*pairs, keys=("role", "content"))


def make_records_df(spark, *records):
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    return plain.with_conflicting_columns(
        create_literal_df(spark, rows, "record string")
    )


def test_normalizes_records_with_mixed_layouts(spark):
    user_turn = ("user", "Q")
    assistant_turn = ("assistant", "A")
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}]
    speaker_turns = turns(("human", "Q"), ("tool", 1), keys=("from", "value"))
    cases = [
        (
            {"messages": messages(user_turn, assistant_turn), "meta": {"prompt": 1}},
            "messages",
            [user_turn, assistant_turn],
        ),
        (
            {"messages": messages(("user", content_parts), (None, None))},
            "messages",
            [user_turn, ("", "")],
        ),
        ({"conversations": speaker_turns}, "speakers", [user_turn, ("tool", "1")]),
        (
            {"output": "A", "input": "I", "instruction": "Q"},
            "instruction",
            [("user", "Q\n\nI"), assistant_turn],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "prompt": None},
            "instruction",
            [user_turn, assistant_turn],
        ),
        (
            {"instruction": "Q", "response": ""},
            "instruction_response",
            [user_turn, ("assistant", "")],
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            "prompt_completion",
            [("system", "S"), user_turn, assistant_turn],
        ),
        (
            {"prompt": messages(user_turn), "completion": messages(assistant_turn)},
            "prompt_messages",
            [user_turn, assistant_turn],
        ),
        (
            {"question": "Q", "answer": "A"},
            "question_answer",
            [user_turn, assistant_turn],
        ),
    ]
    result_df = normalize_turns(
        make_records_df(spark, *(record for record, _, _ in cases))
    ).select("layout", "turns")
    assert_rows_equal(
        result_df, [(layout, turns(*pairs)) for _, layout, pairs in cases], ordered=True
    )


def test_unrecognized_records_are_kept_with_null_outputs(spark):
    ambiguous_record = {
        "prompt": "Q",
        "completion": "A",
        "question": "Q",
        "answer": "A",
    }
    invalid_records = [
        None,
        "",
        "{broken",
        "[1]",
        "3",
        {},
        {"prompt": "Q"},
        {"messages": []},
        {"messages": [1]},
        ambiguous_record,
    ]
    formatted_df = format_chats(
        normalize_turns(make_records_df(spark, *invalid_records))
    )
    assert_rows_equal(
        formatted_df.select("layout", "turns", "formatted", "loss_spans"),
        [(None,) * 4] * 10,
    )


def test_fingerprint_ignores_values_field_order_and_encoding(spark):
    json_df = make_records_df(
        spark,
        {"prompt": "a", "completion": "b"},
        {"id": 1, "completion": "c", "prompt": "d"},
    )
    schema = "record struct<completion string, prompt string>"
    struct_df = create_literal_df(
        spark, [({"completion": "e", "prompt": "f"},)], schema
    )
    dfs = [json_df, struct_df, json_df.withColumn("record", parse_json("record"))]
    assert (
        len(
            {
                row
                for df in dfs
                for row in collect_tuples(normalize_turns(df).select("fingerprint"))
            }
        )
        == 1
    )


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    log_spec = MessagesSpec("case.log", "by.kind", "said", {"agent": "assistant"})
    ticket_layouts = {"ticket": (TurnSpec("system", ("case.topic",)), log_spec)}
    record = {"case": {"topic": "T", "log": [{"by": {"kind": "agent"}, "said": "A"}]}}
    result_df = normalize_turns(
        make_records_df(spark, record), layouts=ticket_layouts
    ).select("turns")
    assert_rows_equal(result_df, [(turns(("system", "T"), ("assistant", "A")),)])
    with pytest.raises(ValueError, match="both fit"):
        layout_fingerprints(
            {**LAYOUTS, "again": (TurnSpec("user", ("question", "answer")),)}
        )


def test_loss_spans_cover_only_assistant_text(spark):
    chats_df = create_literal_df(
        spark,
        [(turns(("user", "😀</turn>"), ("assistant", "a\\b")),), ([],)],
        TURNS_SCHEMA,
    )
    expected_text = "### user: 😀<\\/turn></turn>\n### assistant: a\\\\b</turn>\n"
    assert_rows_equal(
        format_chats(chats_df).select("formatted", "loss_spans"),
        [(expected_text, [{"start": 42, "end": 46}]), ("", [])],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = Random(0)
    fragments = [
        template.start,
        template.end,
        template.separator,
        template.end[:-1],
        *"\\\n#<$1😀%+ ",
        "assistant",
    ]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        turns(
            *(
                (rng.choice(["assistant", generate_payload()]), generate_payload())
                for _ in range(n % 5)
            )
        )
        for n in range(300)
    ]
    chats.append(turns(("assistant", template.end * 200_000)))
    formatted_df = format_chats(
        create_literal_df(spark, [(chat,) for chat in chats], TURNS_SCHEMA), template
    )
    text_col = col("formatted")
    start_marker_count = regexp_count(text_col, lit(rf"\Q{template.start}\E"))
    result_df = formatted_df.select(
        template.read_turns(text_col),
        template.read_loss_text(text_col, col("loss_spans")),
        start_marker_count,
    )
    assistant_texts = (
        "".join(turn["text"] for turn in chat if turn["role"] == "assistant")
        for chat in chats
    )
    assert_rows_equal(
        result_df,
        list(zip(chats, assistant_texts, map(len, chats), strict=True)),
        ordered=True,
    )


@pytest.mark.parametrize(
    "markers", [{"end": "###"}, {"start": "#"}, {"end": "<\\>"}, {"separator": "x"}]
)
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 5000, "assistant", "y"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (1, 5000, "assistant", "y"), (None, -1, "user", "x")]
    messages_df = plain.with_conflicting_columns(
        create_literal_df(spark, rows, MESSAGE_SCHEMA)
    )
    digests_df = digest_conversations(messages_df).drop("formatted_chars")
    transcript = "user\na\nuser\nb\n\n\nassistant\ny\nassistant\ny\nuser\nz\n"
    expected_row = (1, 6, plain.digest(transcript), 2, plain.digest("yy"))
    assert_rows_equal(
        digests_df,
        [expected_row, (None, 1, plain.digest("user\nx\n"), 0, plain.digest(""))],
    )
    assert "Python" not in get_executed_plan(
        digests_df
    ) and "Arrow" not in get_executed_plan(digests_df)
    assert_rows_equal(
        digest_conversations(create_literal_df(spark, [], MESSAGE_SCHEMA)), []
    )


def test_splits_long_conversation_into_bounded_records(spark):
    messages_df = create_literal_df(
        spark, [(1, turn, "user", "x") for turn in range(25)], MESSAGE_SCHEMA
    )
    parts_df = normalize_turns(
        group_turns_into_records(messages_df, turns_per_record=10)
    )
    assert_rows_equal(
        parts_df.select("part", array_size("turns")), [(0, 10), (1, 10), (2, 5)]
    )
