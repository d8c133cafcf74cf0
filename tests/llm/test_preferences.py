"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

from clicklens.llm import preferences, tables, token_trees
from tests.support import make_df, rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string, chosen string"
ENCODING = tables.byte_pair_encoding(tables.read_ranks())
TEMPLATE = preferences.ChatTemplate()


def examples(spark, chosen, rejected) -> list[dict]:
    turn_dfs = (
        make_df(spark, TURN_SCHEMA, [(*row, "extra") for row in rows])
        for rows in (chosen, rejected)
    )
    return (
        preferences.format_preferences(*turn_dfs)
        .orderBy("pair_id")
        .toArrow()
        .to_pylist()
    )


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def render_turns(turns) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in turns
    )


def decode_tokens(ids) -> str:
    special_tokens = {
        TEMPLATE.start_id: TEMPLATE.start.encode(),
        TEMPLATE.end_id: TEMPLATE.end.encode(),
    }
    return b"".join(
        special_tokens.get(token) or ENCODING.decode_single_token_bytes(token)
        for token in ids
    ).decode()


def test_prompt_is_common_prefix_and_loss_mask_selects_assistant_turns(spark):
    chosen = make_conversation(1, "Hi", "Hello", "2+2?", "Four 😀", "Thanks", "Welcome")
    rejected = make_conversation(1, "Hi", "Hello", "2+2?", "Five <|im_end|>", "Thanks")
    (example,) = examples(spark, chosen, rejected)
    assert (example["prompt_turns"], example["prompt"]) == (3, render_turns(chosen[:3]))
    assert (example["chosen"], example["rejected"]) == (
        render_turns(chosen[3:]),
        render_turns(rejected[3:]),
    )
    for name in ("prompt", "chosen", "rejected"):
        assert decode_tokens(example[f"{name}_ids"]) == example[name]
    target_ids = [
        token
        for token, mask in zip(
            example["chosen_ids"], example["chosen_mask"], strict=True
        )
        if mask
    ]
    assert decode_tokens(target_ids) == "Four 😀<|im_end|>Welcome<|im_end|>"
    assert example["rejected_ids"].count(TEMPLATE.end_id) == 2


def test_handles_edge_case_pairs(spark, tiny_pieces):
    identical = make_conversation(1, "a", "b")
    longer = make_conversation(2, "a", "b", "c")
    unpaired = make_conversation(3, "only", "chosen")
    malformed = [
        (4, 0, None, None),
        (4, None, "assistant", "last"),
        (4, 1, "user", "z"),
        (4, 1, "user", "y"),
    ]
    chosen = [
        *identical,
        *identical,
        *longer,
        *unpaired,
        *malformed,
        *make_conversation(None, "lost"),
    ]
    actual = examples(
        spark, chosen, [*identical, *longer[:2], malformed[0], malformed[2]]
    )
    assert [
        (row["pair_id"], row["prompt"], row["chosen"], row["rejected"])
        for row in actual
    ] == [
        (1, render_turns(identical), "", ""),
        (2, render_turns(longer[:2]), render_turns(longer[2:]), ""),
        (3, "", render_turns(unpaired), ""),
        (
            4,
            render_turns([(4, 0, "", "")]),
            render_turns([malformed[3], malformed[2], malformed[1]]),
            render_turns([malformed[2]]),
        ),
    ]
    assert examples(spark, [], []) == []


def test_random_pairs_with_misaligned_turn_numbers_match_brute_force(spark):
    rng = random.Random(0)
    chosen = []
    rejected = []
    expected = []
    for pair_id in range(150):
        sides = [
            [
                (rng.choice("uuuuua"), rng.choice("xxxy"))
                for _ in range(rng.randint(1, 5))
            ]
            for _ in "cr"
        ]
        prefix_len = max(
            size
            for size in range(min(map(len, sides)) + 1)
            if sides[0][:size] == sides[1][:size]
        )
        turn_ids = [sorted(rng.sample(range(-3, 9), len(turns))) for turns in sides]
        chosen_turns, rejected_turns = (
            [(pair_id, n, *turn) for n, turn in zip(*side, strict=True)]
            for side in zip(turn_ids, sides, strict=True)
        )
        chosen = chosen + chosen_turns
        rejected = rejected + rejected_turns
        expected.append(
            (
                prefix_len,
                render_turns(chosen_turns[:prefix_len]),
                render_turns(chosen_turns[prefix_len:]),
                render_turns(rejected_turns[prefix_len:]),
            )
        )
    actual = examples(spark, rng.sample(chosen, len(chosen)), rejected)
    assert [
        (row["prompt_turns"], row["prompt"], row["chosen"], row["rejected"])
        for row in actual
    ] == expected


def test_very_long_pair_with_long_whitespace_run_produces_one_row(spark):
    question = "why " * 1_000_000 + " " * 1_100_000 + "?"
    (example,) = examples(
        spark,
        make_conversation(1, question, "yes"),
        make_conversation(1, question, "no"),
    )
    assert (
        example["prompt"]
        == decode_tokens(example["prompt_ids"])
        == render_turns(make_conversation(1, question))
    )
    assert [
        decode_tokens(example[f"{side}_ids"]) for side in ("chosen", "rejected")
    ] == [
        render_turns(make_conversation(1, "", answer)[1:]) for answer in ("yes", "no")
    ]


def test_examples_and_token_counts_agree_on_rare_code_points(spark):
    text = "".join(
        f"a{chr(code)}'s 1{chr(code)} "
        for code in [*range(0x800, 0x900), *range(0x10000, 0x20000, 37)]
    )
    (example,) = examples(
        spark, make_conversation(1, "", text), make_conversation(1, "")
    )
    counts_df = token_trees.count_tokens(
        make_df(spark, "doc_id long, text string", [(1, text)])
    )
    assert rows_of(counts_df, "n_tokens") == [(sum(example["chosen_mask"]) - 1,)]
