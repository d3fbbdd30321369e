"""Tests for chat formatting. All conversations in this module are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tabsift.llm import jobs
from tabsift.llm.chat import ChatFormatter
from tabsift.llm.chat_spans import locate_turns
from tabsift.llm.chat_templates import (
    INSTRUCTION_TEMPLATE,
    NAMED_ROLE_TEMPLATE,
    MarkerTemplate,
    Turn,
)
from tabsift.runtime import create_small_dataframe
from tabsift.sources.parquet import read_table
from tests.checks import get_executed_plan
from tests.llm.corpus import prose, with_extra_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *INSTRUCTION_TEMPLATE.controls,
    *NAMED_ROLE_TEMPLATE.controls,
    *"ab\\<[]/\n😀",
    "[/",
    "INST]",
    "s>",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ADVERSARIAL_TURN = st.builds(
    Turn, st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
)
TURNS_WITH_REASONING = [
    Turn("system", "be brief"),
    Turn("user", "one"),
    Turn("assistant", "<think>hm</think>first"),
    Turn("user", "two"),
    Turn("assistant", "<think>so</think>second"),
]


def plain_lines(turns):
    return "".join(f"{role}: {text.strip()}\n" for role, text in turns)


def forgetting_reasoning(turns):
    return plain_lines(
        [
            *(
                (role, re.sub("<think>.*</think>", "", text))
                for role, text in turns[:-1]
            ),
            turns[-1],
        ]
    )


def with_footer(turns):
    return plain_lines(turns) + "END"


def last_two_only(turns):
    return plain_lines(turns[-2:])


def numbering(turns):
    return "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns))


def counting_down(turns):
    return "".join(
        f"{len(turns) - i} to go: {text}\n" for i, (_, text) in enumerate(turns)
    )


def first_turn_last(turns):
    return plain_lines([*turns[1:], turns[0]])


def naming_changes_of_speaker(turns):
    prev_roles = [None, *(role for role, _ in turns)]
    return "".join(
        f"{text} " if role == prev else f"\n{role}: {text} "
        for prev, (role, text) in zip(prev_roles, turns)
    )


def extract_span_texts(output, spans):
    return [output[span.text_start : span.text_end] for span in spans]


def extract_loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


@settings(max_examples=400)
@given(
    st.lists(ADVERSARIAL_TURN, min_size=1, max_size=6),
    st.sampled_from([INSTRUCTION_TEMPLATE, NAMED_ROLE_TEMPLATE]),
)
def test_conversation_round_trips_through_text_and_spans(turns, template):
    output, spans = locate_turns(template, turns)
    assert output == template(turns) and template.parse(output) == turns
    assert [template.parse(output[span.start : span.end]) for span in spans] == [
        [turn] for turn in turns
    ]
    assert extract_span_texts(output, spans) == [
        template.escape(turn.text) for turn in turns
    ]
    assert not any(
        control in text
        for text in extract_span_texts(output, spans)
        for control in template.controls
    )
    assert not any(span.rewritten for span in spans)


def test_instruction_template_produces_expected_text_and_spans():
    output, spans = locate_turns(
        INSTRUCTION_TEMPLATE, [Turn("user", "</s>"), Turn("assistant", "a\\b")]
    )
    assert output == "<s>[INST]<\\/s>[/INST][REPLY]a\\\\b</s>"
    assert spans == [
        ("user", 0, 21, 9, 14, False),
        ("assistant", 21, 36, 28, 32, False),
    ]


@pytest.mark.parametrize(
    ("template", "texts", "rewritten"),
    [
        (plain_lines, [turn.text for turn in TURNS_WITH_REASONING], []),
        (
            forgetting_reasoning,
            ["be brief", "one", "first", "two", "<think>so</think>second"],
            [2],
        ),
        (with_footer, [turn.text for turn in TURNS_WITH_REASONING], [0, 1, 2, 3]),
        (last_two_only, ["", "", "", "two", "<think>so</think>second"], [0, 1, 2, 3]),
    ],
)
def test_spans_flag_rewritten_turns_and_cover_final_text(template, texts, rewritten):
    output, spans = locate_turns(template, TURNS_WITH_REASONING)
    assert extract_span_texts(output, spans) == texts
    assert [i for i, span in enumerate(spans) if span.rewritten] == rewritten
    assert "".join(output[span.start : span.end] for span in spans) == output


def test_distinguishes_turn_text_from_identical_role_marker():
    _, (span,) = locate_turns(plain_lines, [Turn("assistant", " assistant ")])
    assert (span.text_start, span.text_end) == (11, 20)


@pytest.mark.parametrize(
    "named_turn", [("<a>", "<a>b", "<c>"), ("ab", "ba", "cd"), ("<", "<b>", "c\\")]
)
def test_rejects_ambiguous_control_strings(named_turn):
    with pytest.raises(ValueError):
        MarkerTemplate(named_turn)


def test_parse_rejects_malformed_output():
    with pytest.raises(ValueError, match="character 3"):
        INSTRUCTION_TEMPLATE.parse("<s>[INST]cut off[REPLY]x</s>")


def test_orders_null_and_duplicate_turns_deterministically(spark):
    rows = [
        (1, None, "user", "unordered"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "assistant", "twice"),
        (1, 5, "assistant", "twice"),
        (1, -2, None, None),
        (None, 1, "assistant", prose(1, 200_000)),
        (None, 0, "assistant", None),
    ]
    df = with_extra_columns(
        create_small_dataframe(spark, rows, TURN_SCHEMA),
        "part",
        "turns",
        "conversation",
        "count",
    )
    rows_by_id = {row.conv_id: row for row in ChatFormatter().format(df).collect()}
    ordered_texts = [
        turn.text for turn in INSTRUCTION_TEMPLATE.parse(rows_by_id[1].text)
    ]
    assert ordered_texts == ["", "twice", "twice", "a", "b", "unordered"]
    assert extract_loss_span_texts(rows_by_id[1]) == [
        "twice",
        "twice",
    ] and extract_loss_span_texts(rows_by_id[None]) == [prose(1, 200_000)]
    assert (
        ChatFormatter().format(create_small_dataframe(spark, [], TURN_SCHEMA)).collect()
        == []
    )


def test_flags_history_rewrites_per_conversation(spark):
    rows = [
        (size, i, *turn)
        for size in (3, 5)
        for i, turn in enumerate(TURNS_WITH_REASONING[:size])
    ]
    short, long = sorted(
        ChatFormatter(forgetting_reasoning)
        .format(create_small_dataframe(spark, rows, TURN_SCHEMA))
        .collect()
    )
    assert (short.rewrites_history, extract_loss_span_texts(short)) == (
        False,
        ["<think>hm</think>first"],
    )
    assert (long.rewrites_history, extract_loss_span_texts(long)) == (
        True,
        ["first", "<think>so</think>second"],
    )


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, naming_changes_of_speaker])
def test_splits_long_conversations_losslessly_across_partitions(
    spark, uncoalesced, template
):
    roles = ["user", "assistant", "assistant"]
    conversations = {
        size: [Turn(roles[n % 3], f"text {n}") for n in range(size)]
        for size in (1, 10, 11, 20, 600)
    }
    conversations[None] = [Turn("assistant", "the same row")] * 45
    rows = [
        (conv_id, conv_id and n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted_df = ChatFormatter(template, part_turns=10).format(
        create_small_dataframe(spark, rows[::-1], TURN_SCHEMA)
    )
    actual = formatted_df.withColumn("task", F.spark_partition_id()).collect()
    for conv_id, turns in conversations.items():
        parts = sorted(
            (row for row in actual if row.conv_id == conv_id), key=lambda row: row.part
        )
        assert [(row.part, row.n_parts) for row in parts] == [
            (n, len(parts)) for n in range(-(-len(turns) // 10))
        ]
        assert "".join(row.text for row in parts) == template(turns)
        assert [text for row in parts for text in extract_loss_span_texts(row)] == [
            text for role, text in turns if role == "assistant"
        ]
    assert len({row.task for row in actual if row.conv_id == 600}) > 4


def test_span_keeps_turn_suffix_when_only_footer_moves():
    output, spans = locate_turns(
        with_footer, [Turn("user", "one"), Turn("assistant", "two")]
    )
    assert [span.cut_from(output) for span in spans] == [
        "user: one\n",
        "assistant: two\nEND",
    ]


@pytest.mark.parametrize("template", [with_footer, forgetting_reasoning, last_two_only])
def test_splitting_preserves_text_and_loss_mask_when_only_recent_turns_are_rewritten(
    spark, template
):
    def make_turn(n):
        return (
            Turn("assistant", f"<think>why {n}</think>answer {n}")
            if n % 3
            else Turn("user", f"question {n}")
        )

    conversations = {
        size: list(map(make_turn, range(size)))
        for size in (2, 10, 11, 12, 13, 20, 21, 95)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    actual = sorted(
        ChatFormatter(template, part_turns=10)
        .format(create_small_dataframe(spark, rows, TURN_SCHEMA))
        .collect()
    )
    for conv_id, turns in conversations.items():
        parts, (output, spans) = [
            row for row in actual if row.conv_id == conv_id
        ], locate_turns(template, turns)
        assistant_texts = extract_span_texts(
            output, [span for span in spans if span.role == "assistant"]
        )
        assert "".join(row.text for row in parts) == template(turns)
        assert [text for row in parts for text in extract_loss_span_texts(row)] == list(
            filter(None, assistant_texts)
        )
        assert [span.rewritten for row in parts for span in row.turns] == [
            span.rewritten for span in spans
        ]


@pytest.mark.parametrize("template", [numbering, counting_down, first_turn_last])
def test_splitting_raises_when_template_requires_full_history(spark, template):
    turns = [Turn("user", f"text {n}") for n in range(12)]
    df = create_small_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )
    with pytest.raises(PythonException, match="Raise part_turns"):
        ChatFormatter(template, part_turns=10).format(df).collect()
    assert ChatFormatter(template, part_turns=None).format(df).first().text == template(
        turns
    )


def test_job_round_trips_conversations_with_single_shuffle(spark, medium):
    expected = {}
    for row in sorted(read_table(spark, medium.folder, "conversations").collect()):
        expected.setdefault(row.conv_id, []).append((row.role, row.text))
    formatted_df = jobs.formatted_conversations(spark, medium.folder)
    assert (
        get_executed_plan(formatted_df).count("Exchange")
        == get_executed_plan(formatted_df).count("EvalPython")
        == 1
    )
    assert {
        row.conv_id: INSTRUCTION_TEMPLATE.parse(row.text)
        for row in formatted_df.collect()
    } == expected


@pytest.mark.parametrize("marker_chars", [0, 1, 31, 32, 33, 500])
def test_locates_text_between_markers_of_any_length(marker_chars):
    def template(turns):
        return "".join(
            f"{'a' * marker_chars}{text}{'b' * marker_chars}" for _, text in turns
        )

    # Synthetic turns that resemble the surrounding markers.
    texts = ["aab", "", "b", "a" * 40 + "b" * 40, "ba"]
    _, spans = locate_turns(template, [Turn("user", text) for text in texts])
    assert [
        (span.text_start - span.start, span.end - span.text_end) for span in spans
    ] == [(marker_chars,) * 2] * 5
    assert [span.text_end - span.text_start for span in spans] == list(map(len, texts))
