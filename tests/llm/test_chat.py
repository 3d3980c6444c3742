"""Test conversation snapshot deduplication against a brute-force comparison. All chat turns are synthetic."""

import random

import pytest

from salesfloor.llm.chat import ChatTemplate, format_conversations
from salesfloor.session import create_local_df

ROLES = ("user", "assistant")


def create_turns_df(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*",
        "1 AS part",
        "2 AS digest",
        "3 AS position",
        "4 AS part_key",
        "5 AS n_turns",
    )


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_formats_exactly_the_maximal_conversations(spark, turns_per_part):
    rng = random.Random(5)
    conversations = [
        [
            (ROLES[n % 2], rng.choice(["hi", "hi", "😀 <|im_end|>", ""]))
            for n in range(rng.randint(1, 7))
        ]
        for _ in range(300)
    ]
    conversations += [
        [("user", "long " * 100_000), *[("assistant", "again")] * n]
        for n in (1500, 2100)
    ]
    rows = [
        (i, i + 3 * n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)

    actual = {}
    for row in sorted(
        format_conversations(
            create_turns_df(spark, rows), turns_per_part=turns_per_part
        ).collect()
    ):
        assert (row.n_turns, row.n_copies) == (
            len(conversations[row.conv_id]),
            conversations.count(conversations[row.conv_id]),
        )
        part_turns = conversations[row.conv_id][row.part * turns_per_part :][
            :turns_per_part
        ]
        assistant_texts = [
            f"{text}<|im_end|>\n" for role, text in part_turns if role == "assistant"
        ]
        assert [
            row.text[start:end] for start, end in row.trained_spans
        ] == assistant_texts
        actual[row.conv_id] = actual.get(row.conv_id, "") + row.text

    def is_maximal(turns):
        return not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )

    assert actual == {
        conversations.index(turns): format_chatml(turns)
        for turns in conversations
        if is_maximal(turns)
    }


def test_handles_nulls_tied_turns_and_similar_conversations(spark):
    rows = [
        (None, 0, "user", "no id"),
        *[(1, None, "user", "last"), (1, 5, None, None)],
        *[(2, 0, "user", "a"), (2, 0, "user", "b")],
        *[(3, 0, "use", "rx"), (4, 0, "user", "x")],
        *[
            (5, 0, "user", "p"),
            (5, 1, "user", "q"),
            (6, 0, "user", "q"),
            (6, 1, "user", "p"),
        ],
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), ChatTemplate("", ":", ";")
    )
    actual = {row.conv_id: row.text for row in formatted_df.collect()}
    assert actual.pop(2) in ("user:a;user:b;", "user:b;user:a;")
    assert actual == {
        None: "user:no id;",
        1: "unknown:;user:last;",
        3: "use:rx;",
        4: "user:x;",
        5: "user:p;user:q;",
        6: "user:q;user:p;",
    }
