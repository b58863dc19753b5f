"""Repaired conversations against a plain search over all edits."""

import hashlib
import random

import pytest

from airweave.llm import turn_repair
from airweave.llm.turn_repair import Edit, Repair, comes_first, first_difference, first_fault, repair_digests
from plain_turn_repair import plain_repair


def random_turns(rng, size):
    roles, faults = ["system", "user", "assistant", "tool", ""], [None, None, None, "blank", "duplicate", "truncated"]
    return [(rng.choice(roles), rng.choice(faults)) for _ in range(size)]


def letters(turns, settle=None):
    repair, text = Repair(), ""
    for i, (role, fault) in enumerate(turns, 1):
        repair.add(role, "x", fault)
        if settle and i % settle == 0:
            text += "".join(edit.letter for edit in repair.settled())
    cost, rest = repair.finish()
    return cost, text + "".join(edit.letter for edit in rest)


def test_equals_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        turns = random_turns(rng, rng.randrange(12))
        assert letters(turns) == plain_repair(tuple(turns)), turns


def test_settling_early_changes_nothing():
    rng = random.Random(2)
    for _ in range(200):
        turns = random_turns(rng, rng.randrange(60))
        assert letters(turns) == letters(turns, settle=1 + rng.randrange(9)), turns


def test_colliding_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(turn_repair, "_PRIME", 2)
    rng = random.Random(3)
    for _ in range(500):
        turns = random_turns(rng, rng.randrange(12))
        assert letters(turns) == plain_repair(tuple(turns)), turns


def test_first_difference_of_long_chains():
    a = b = Edit("", None, None)
    for i in range(1000):
        a, b = Edit("K", None, a), Edit("R" if i == 617 else "K", None, b)
    assert [edit.depth for edit in first_difference(a, b)] == [618, 618]
    assert comes_first(a, b) and not comes_first(b, a)


@pytest.mark.parametrize(
    ("text", "copy", "fault"),
    [("", 1, "blank"), (" \t\n", 2, "blank"), ("Hi", 2, "duplicate"), ("Hi", 1, "truncated"), ("Hi! \n", 1, None), (" ", 1, "truncated")],
)
def test_first_fault(text, copy, fault):
    assert first_fault(text, copy) == fault


# Chat turns made up for the test.
CHATS = [
    (1, 1, "user", "Hello."),
    (1, 2, "assistant", "Good day."),
    (2, 1, "user", "Hello."),
    (2, 1, "user", "Hello."),
    (2, 4, "user", "Fine!"),
    (3, None, "assistant", None),
    (3, 7, None, "Who?"),
    (5, 1, "system", "Be brief."),
    (5, 2, "user", "Why"),
]


def test_conversations(spark):
    turns = spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string")
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    found = {row["conv_id"]: row for row in repair_digests(turns, every).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {key: [row[name] for name in names] for key, row in found.items()} == {
        1: [0, 0, 0, 0, 0, 0, "KK"],
        2: [2, 0, 1, 0, 2, 3, "KDR"],
        3: [0, 1, 0, 0, 1, 4, "DD"],
        4: [0, 0, 0, 0, 0, 0, ""],
        5: [0, 0, 0, 1, 0, 4, "DD"],
    }
    assert found[2]["repaired_sha256"] == hashlib.sha256(b"user:Hello.\nassistant:Fine!").hexdigest()
    assert found[4]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 4001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert repair_digests(turns, turns).first()["audit"] == "K" * 4000
    assert repair_digests(turns.where("false"), turns.where("false")).count() == 0
