"""Tests for chat training examples. All turns are synthetic, including the adversarial ones."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reviewmill.llm import chat, queries
from tests.builders import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.corpus import generate_text, read_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def make_edge_case_rows():
    rng = Random(5)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "␛",
        "␛e",
        "␛n",
        "\n",
        "e",
        "n",
        "😀",
        "\\E",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (rng.randrange(12), rng.choice([None, *range(9)]), role, make_fuzz_text())
        for role in [*rng.choices(roles, k=120), *(make_fuzz_text() for _ in range(20))]
    ]
    special_cases = [
        (None, 0, "assistant", None),
        (20, 0, "user", "no reply"),
        (21, 0, None, None),
    ]
    return [
        *rows,
        *rows[:10],
        *special_cases,
        (22, 0, "assistant", generate_text(1, 30_000)),
    ]


def test_examples_include_context_and_limit_loss_to_the_reply(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("assistant", "<|x|>"),
    ]
    rows = [(7, i, *turn) for i, turn in enumerate([*messages, ("user", "Bye")])]
    examples_df = chat.expand_conversations(
        make_df(spark, TURNS_SCHEMA, reversed(rows))
    )
    first_text = (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHéllo<|im_end|>\n"
    )
    second_text = first_text + "<|im_start|>assistant\n<␛|x|><|im_end|>\n"
    assert collect_sorted_rows(examples_df) == [
        (7, 3, False, first_text, first_text.index("Héllo"), 5, False),
        (7, 4, True, second_text, second_text.index("<␛"), 6, False),
    ]


@pytest.mark.parametrize("examples_per_part", [2, 32])
def test_adversarial_and_edge_case_turns_round_trip(spark, examples_per_part):
    rows = make_edge_case_rows()
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
    examples_df = chat.expand_conversations(
        turns_df, "assistant", True, examples_per_part
    )
    parsed_df = examples_df.select(
        "conv_id", chat.parse_turns(col("text")), chat.loss_text()
    )
    expected = {
        (conv_id, tuple(messages[:num_turns]), text if role == "assistant" else "")
        for conv_id, messages in group_sorted_turns(rows).items()
        for num_turns, (role, text) in enumerate(messages, 1)
        if role == "assistant" or num_turns == len(messages)
    }
    actual = [
        (key, tuple(map(tuple, messages)), loss_text)
        for key, messages, loss_text in parsed_df.collect()
    ]
    assert (set(actual), len(actual)) == (expected, len(expected))
    assert not re.search("Python|Pandas|InArrow|Join", get_executed_plan(examples_df))


def test_long_conversation_is_split_across_partitions(spark):
    rows = [(1, turn, "assistant", "yes") for turn in range(400)]
    examples_df = chat.expand_conversations(make_df(spark, TURNS_SCHEMA, rows))
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            examples_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 400 and max(sizes) < 250


def test_unsplit_examples_group_by_conversation_without_extra_shuffle(spark):
    examples_df = chat.expand_conversations(
        make_df(spark, TURNS_SCHEMA, make_edge_case_rows())
    )
    longest_df = examples_df.where("NOT is_split").groupBy("conv_id").agg(F.max("text"))
    assert get_executed_plan(longest_df).count("Exchange") == 1


def test_empty_input_returns_no_examples(spark):
    assert queries.conversation_digests(make_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_digests_cover_every_turn_and_each_reply_once(spark, small_dir):
    rows = (
        read_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
        + make_edge_case_rows()
    )
    rows += [
        (-5, turn, ("user", "assistant")[turn % 2], f"é {turn}")
        for turn in range(2_401)
    ]
    expected = set()
    for conv_id, messages in group_sorted_turns(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.add((conv_id, len(messages), full_digest, len(loss_text), loss_digest))
    digests_df = queries.conversation_digests(make_df(spark, TURNS_SCHEMA, rows))
    assert {row[:5] for row in collect_sorted_rows(digests_df)} == expected
