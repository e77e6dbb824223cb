"""Conversation repair against plain Python that tries every edit. All turns are made up for the test."""

from __future__ import annotations

import random

import pytest
from plain_repair import repaired

from panelforge.llm import conversations
from panelforge.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, edit string, first int"


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA)


def _made_up_rows(seed, conversations=150, most=9):
    rnd = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", " \t\n", "", None, "Why? ", "é ü.\n", "one more"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = [
        (rnd.choice([i, i, i, None]), rnd.choice([turn, turn, turn, turn + 3, None]), rnd.choice(roles), rnd.choice(texts))
        for i in range(conversations)
        for turn in range(rnd.randrange(most))
    ]
    return [row for row in rows if row[0] is not None or rnd.random() < 0.05]


@pytest.mark.parametrize("block", [4096, 2])
def test_cheapest_repair_is_found(table, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = _made_up_rows(block)
    whole, turns = repair_conversations(table(rows))
    want = repaired(rows)
    assert {row["conv_id"]: tuple(row)[1:] for row in whole.collect()} == want
    audits = {conv: "" for conv in want}
    for row in turns.orderBy("conv_id", "place").collect():
        audits[row["conv_id"]] += row["edit"]
        assert (row["turn"] is None and row["text"] == "" and row["role"] in ("user", "assistant")) or row["edit"] != "I"
    assert audits == {conv: result[6].replace("D", "") for conv, result in want.items()}


def test_one_long_conversation(table):
    rows = [(7, turn, "user" if turn % 2 else "assistant", f"Line {turn}.") for turn in range(9000)]
    (row,) = repair_conversations(table(rows))[0].collect()
    # The first turn is the assistant's: deleting it and the last one is cheaper than two new turns.
    assert (row["gaps"], row["illegal"], row["cost"], row["audit"]) == (0, 0, 4, "D" + "K" * 8998 + "D")


def test_empty_table(table):
    whole, turns = repair_conversations(table([]))
    assert whole.count() == turns.count() == 0


def test_few_nodes_serve_all_endings():
    conversations._node.cache_clear()
    rnd = random.Random(3)
    for _ in range(2000):
        conversations.repair("".join(rnd.choices("suaxSUAX-", k=rnd.randrange(60))))
    assert conversations._node.cache_info().currsize < 1000
