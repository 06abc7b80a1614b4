"""Test the prompts, completions and masks of preference pairs using synthetic conversations."""

import pytest

from fleetpulse.llm.preferences import ChatTemplate, format_preferences
from tests.compare import assert_same_rows
from tests.llm.corpus import table

MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";", model_role="a")


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id="int64",
        turn="int64",
        role="string",
        text="string",
        part="string",
        side="string",
    )


def make_conversations_df(spark, turns_by_id: dict):
    return make_turns_df(
        spark,
        [
            (conv_id, n, turn[0], turn[1:])
            for conv_id, turns in turns_by_id.items()
            for n, turn in enumerate(turns)
        ],
    )


def test_common_prefix_becomes_prompt_and_masks_cover_assistant_turns(spark):
    chosen = {
        1: ["uhi", "aok", "umore", "a👍", "uand", "ayes"],
        2: ["ux", "ay"],
        3: ["ux", "ay"],
        4: ["ux"],
        5: ["ux"],
    }
    rejected = {
        1: ["uhi", "aok", "umore", "ano", "uand"],
        2: ["ux", "ay"],
        3: ["ux"],
        4: ["ax"],
        6: ["ax"],
    }
    pairs_df = format_preferences(
        make_conversations_df(spark, chosen),
        make_conversations_df(spark, rejected),
        MINIMAL_TEMPLATE,
    ).drop("part")
    assert sorted(pairs_df.collect()) == [
        (
            1,
            3,
            "<u>hi;<a>ok;<u>more;",
            "<a>👍;<u>and;<a>yes;",
            "<a>no;<u>and;",
            [(3, 5), (15, 19)],
            [(3, 6)],
            True,
        ),
        (2, 2, "<u>x;<a>y;", "", "", [], [], False),
        (3, 1, "<u>x;", "<a>y;", "", [(3, 5)], [], False),
        (4, 0, "", "<u>x;", "<a>x;", [], [(3, 5)], False),
        (5, 0, "", "<u>x;", "", [], [], False),
        (6, 0, "", "", "<a>x;", [], [(3, 5)], False),
    ]


def test_handles_nulls_duplicates_and_tied_turn_numbers(spark):
    shared_turns = [
        (None, None, "s", "first"),
        (None, 0, None, None),
        (None, 1, "u", "b"),
        (None, 1, "u", "a"),
    ]
    long_text = "x" * 500_000
    chosen_df = make_turns_df(
        spark, [*shared_turns, *shared_turns, (None, 2, "a", long_text)]
    )
    rejected_df = make_turns_df(spark, [*shared_turns, (None, 2, "a", "")])
    assert_same_rows(
        format_preferences(chosen_df, rejected_df, MINIMAL_TEMPLATE).select(
            "conv_id", "prompt", "chosen", "rejected"
        ),
        [(None, "<s>first;<unknown>;<u>a;<u>b;", f"<a>{long_text};", "<a>;")],
    )
    assert format_preferences(
        make_turns_df(spark, []), make_turns_df(spark, [])
    ).isEmpty()


@pytest.mark.parametrize("turns_per_part", [7, 1024])
def test_concatenated_parts_reconstruct_long_conversation(spark, turns_per_part):
    chosen = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(100)]
    rejected = [(*row[:3], "worse") if row[1] == 31 else row for row in chosen]
    parts = sorted(
        format_preferences(
            make_turns_df(spark, chosen),
            make_turns_df(spark, rejected),
            turns_per_part=turns_per_part,
        ).collect()
    )

    def render_turns(rows) -> str:
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows
        )

    concatenated = [
        "".join(part[column] for part in parts)
        for column in ("prompt", "chosen", "rejected")
    ]
    assert concatenated == [
        render_turns(chosen[:31]),
        render_turns(chosen[31:]),
        render_turns(rejected[31:]),
    ]
    masked_texts = [
        part.chosen[start:end] for part in parts for start, end in part.chosen_mask
    ]
    assert masked_texts == [f"turn {n}<|im_end|>\n" for n in range(31, 100, 2)]
