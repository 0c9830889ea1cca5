"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

from pyspark.sql.functions import col, lit

from scoreloom.llm.chat_format import (
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from scoreloom.operators.frames import local_frame
from tests.helpers import executed_plan, collect_sorted_rows, session_settings


def make_turns_df(spark, rows):
    turns_df = local_frame(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["part", "entry", "turns", "formatted"], lit("extra"))
    )


def decode_examples(examples_df):
    formatted = col("formatted")
    decoded_df = examples_df.select(
        "conv_id",
        "part",
        parse_turns(formatted),
        extract_loss_texts(formatted, col("loss_spans")),
    )
    return {
        (conv_id, part): (list(map(tuple, turns)), loss_texts)
        for conv_id, part, turns, loss_texts in decoded_df.collect()
    }


def test_template_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(
    spark,
):
    rows = [
        (3, "assistant", "😀 Yes."),
        (0, "system", "Be brief."),
        (2, "user", "a<b [x]"),
        (1, "user", "[INST]"),
    ]
    turns_df = make_turns_df(
        spark,
        [(1, *row) for row in [*rows, (4, "assistant", "Bye"), (5, "tool", "42")]],
    )
    (example,) = format_conversations(turns_df).collect()
    assert example.n_messages == 4
    assert example.formatted == (
        r"<s>[SYS]Be brief.[/SYS][INST][\INST][MORE]a<b [x][/INST][ASST]😀 Yes.[MORE]Bye</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [
        example.formatted[start : start + length]
        for start, length in example.loss_spans
    ] == ["😀 Yes.", "Bye"]
    start, length = (
        format_conversations(turns_df, learn_end_marker=True).first().loss_spans[-1]
    )
    assert example.formatted[start : start + length] == "</s>"
    assert not re.search("Python|Arrow", executed_plan(format_conversations(turns_df)))


def test_texts_and_roles_containing_special_tokens_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *"<[]\\\né",
        "s>",
        "/s>",
        "INST]",
        "[/INST]",
        "</s>",
        "[MORE]",
        "[SAYS]",
        "[ROLE]",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    expected = {}
    for conv_id in range(200):
        turns = [
            (
                rng.choice(["user", "assistant", "assistant", "system", random_text()]),
                random_text(),
            )
            for _ in range(5)
        ]
        expected[conv_id, 0] = turns, [
            text for role, text in turns if role == "assistant"
        ]
    rows = [
        (key[0], index, *turn)
        for key, (turns, _) in expected.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert decode_examples(format_conversations(make_turns_df(spark, rows))) == expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word </s> " * 100_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    assert decode_examples(
        format_conversations(
            make_turns_df(spark, [*rows, (None, 0, "assistant", long_text)])
        )
    ) == {
        (1, 0): ([("", ""), ("user", "a"), ("user", "a"), ("user", "b")], []),
        (None, 0): ([("assistant", long_text)], [long_text]),
    }
    assert collect_sorted_rows(format_conversations(make_turns_df(spark, []))) == []


def test_splits_long_conversations_with_sparse_tied_or_duplicate_turns(spark):
    turns = [(("user", "assistant")[index % 2], str(index)) for index in range(2_500)]
    tied_turns = [("assistant", "again")] * 1_500 + [
        ("user", f"{index:03}") for index in range(600)
    ]
    rows = [(1, 1_000 * index, *turn) for index, turn in enumerate(turns)] + [
        (None, 0, *turn) for turn in tied_turns
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = decode_examples(
            format_conversations(
                make_turns_df(spark, [*rows, (2, 10**9, "user", "short")])
            )
        )
    for conv_id, expected in [(1, turns), (None, tied_turns)]:
        assert [parts.pop((conv_id, part))[0] for part in range(3)] == [
            expected[:1_024],
            expected[1_024:2_048],
            expected[2_048:],
        ]
    assert parts == {(2, 0): ([("user", "short")], [])}
