"""Tests for chat formatting. All chat turns are synthetic."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.chat import format_conversations, extract_loss_text, parse_turns
from tests.helpers import get_physical_plan, table
from tests.llm.corpus import assert_native_plan, with_clashing_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<role>",
    "</role>",
    "<\\turn>",
    "<\\\\/role>",
    "<",
    "\\",
    "turn>",
    "\n",
    "😀",
    "$1",
]


def replay_events(events):
    """Replay events in sequence order and return the final turns of each conversation."""
    messages, conversations = {}, defaultdict(list)
    for conv_id, turn, message_id, _, kind, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        old_role, old_text, is_active = messages.get(
            (conv_id, turn, message_id), ("", "", True)
        )
        new_text = old_text + (text or "") if kind == "delta" else text or ""
        messages[conv_id, turn, message_id] = (
            role or old_role,
            new_text,
            is_active if kind == "delta" else kind != "delete",
        )
    for (conv_id, turn, _), (role, text, is_active) in messages.items():
        if is_active:
            conversations[conv_id].append((turn is None, turn or 0, role, text))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def parse_formatted_chat(formatted):
    turns = defaultdict(list)
    loss_texts = defaultdict(str)
    parsed_cols = [
        parse_turns(F.col("text")),
        extract_loss_text(F.col("text"), F.col("loss_spans")),
    ]
    for conv_id, n_turns, part_turns, loss_text in (
        formatted.orderBy("part").select("conv_id", "n_turns", *parsed_cols).collect()
    ):
        assert n_turns == len(part_turns)
        turns[conv_id] += map(tuple, part_turns)
        loss_texts[conv_id] += loss_text
    return turns, loss_texts


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 1, 11, 7, "delta", None, "lo"),
        (1, 0, 10, 0, "message", "user", "Hi"),
        (1, 1, 11, 1, "message", "assistant", "Go"),
        (1, 1, 11, 2, "delta", None, " away"),
        (1, 0, 10, 3, "edit", None, "Hi </turn>"),
        (1, 1, 11, 6, "regenerate", None, "Hel"),
        (1, 1, 11, 7, "delta", None, "lo"),
        (1, 1, 11, 8, "thumbs_up", None, "ignored"),
        (1, 2, 12, None, None, "user", "Oops"),
        (1, 2, 12, 9, "delete", None, None),
    ]
    formatted = format_conversations(table(spark, EVENTS_SCHEMA, events))
    assert get_physical_plan(formatted).count("Exchange") == 1
    assert_native_plan(formatted)
    (row,) = formatted.collect()
    assert (
        row.text
        == "<turn><role>user</role>Hi <\\/turn></turn>\n<turn><role>assistant</role>Hello</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hello"]


@pytest.mark.parametrize("limits", [{}, {"part_turns": 3, "block_events": 40}])
def test_random_logs_match_sequential_replay(spark, at_any_size, limits):
    rng, events = random.Random(0), []
    for seq in range(900):
        conv_id = (
            rng.choice([7, 7, None, *range(rng.randrange(1, 60))]) if seq % 3 else 7
        )
        kind = rng.choice(
            ["delta"] * 6 + ["message", "edit", "regenerate", "delete", None]
        )
        role = rng.choice([None, None, "user", "assistant", "</role>odd\n"])
        text = rng.choice([None, "", "".join(rng.choices(TEXT_FRAGMENTS, k=4))])
        events.append(
            (
                conv_id,
                rng.choice([0, 0, 1, 2, 2, 5, None]),
                rng.randrange(2),
                seq,
                kind,
                role,
                text,
            )
        )
    events += events[::5]
    log = with_clashing_columns(
        table(spark, EVENTS_SCHEMA, events).repartition(4),
        "part",
        "history",
        "block",
        "turns",
    )
    turns, loss_texts = parse_formatted_chat(format_conversations(log, **limits))
    assert turns == replay_events(events)
    assert loss_texts == {
        c: "".join(text for role, text in conv_turns if role == "assistant")
        for c, conv_turns in turns.items()
    }


def test_control_string_combinations_and_long_text_round_trip(spark):
    texts = [
        *map("".join, itertools.product(TEXT_FRAGMENTS, repeat=3)),
        "é" * 2_000_000,
    ]
    events = [
        (i % 5, i, i, 0, "message", "assistant", text) for i, text in enumerate(texts)
    ]
    assert parse_formatted_chat(
        format_conversations(table(spark, EVENTS_SCHEMA, events))
    )[0] == replay_events(events)


def test_empty_log_returns_no_rows(spark):
    assert format_conversations(table(spark, EVENTS_SCHEMA, [])).collect() == []
