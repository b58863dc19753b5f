"""Repair of damaged conversations by the cheapest edits.

A repaired conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant, or it is empty. Edits are named by letter:

* ``K`` keeps a turn, free of charge.
* ``R`` gives a turn the role user or assistant, for 1.
* ``D`` deletes a turn, for 2. Blank and duplicate turns have to go.
* ``I`` inserts an empty user or assistant turn, for 5.

A truncated turn that stays costs 5 more. Of equally cheap repairs, the one whose
letters come first in ASCII order is taken.

Turns are read once, in order. For each role that the last turn may have, the best
edits so far are a chain of linked nodes, and chains share their common beginnings.
Every node knows its ancestors at distances 1, 2, 4 and so on, and a rolling hash of
the letters up to it, so that two equally cheap chains are compared by a search for
their longest common prefix. Letters under equal hashes are then compared as well,
so a collision cannot change the result. What all chains share is settled and
written out, and only the undecided end stays in memory.

Turns follow by ``turn`` (nulls first), then role and text. A null role or text counts
as one space: a blank turn, or a role that can't be kept. Repeated rows are duplicates.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
# What an edit costs, and what a truncated turn costs that stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# The role of the last turn so far, and the turns that may follow it.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# So many undecided edits are looked through for a shared beginning.
SETTLE = 1024

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edit:
    """One edit at the end of a chain of edits; ``turn`` is the ``(role, text)`` that it leaves, if any."""

    __slots__ = ("ancestors", "depth", "hash", "letter", "turn", "twin")

    def __init__(self, letter: str, turn: tuple[str, str] | None, before: Edit | None):
        self.letter, self.turn = letter, turn
        # Equal chains that were compared letter by letter once share a twin.
        self.twin = self
        if before is None:
            self.depth, self.hash, self.ancestors = 0, 0, []
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
        self.ancestors = [before]
        while len(self.ancestors) <= len(self.ancestors[-1].ancestors):
            self.ancestors.append(self.ancestors[-1].ancestors[len(self.ancestors) - 1])

    def at(self, depth: int) -> Edit:
        """The ancestor at ``depth``."""
        node = self
        while node.depth > depth:
            node = node.ancestors[(node.depth - depth).bit_length() - 1]
        return node


def first_difference(a: Edit, b: Edit) -> tuple[Edit, Edit] | None:
    """The first edits of two equally long chains whose letters differ."""
    if a.hash != b.hash:
        for level in reversed(range(len(a.ancestors))):
            if level < len(a.ancestors) and a.ancestors[level].hash != b.ancestors[level].hash:
                a, b = a.ancestors[level], b.ancestors[level]
        found, x, y = (a, b), a.ancestors[0], b.ancestors[0]
    else:
        found, x, y = None, a, b
    # Equal hashes: the letters decide.
    top = x, y
    collision = False
    while x.twin is not y.twin:
        if x.letter != y.letter:
            found, collision = (x, y), True
        x, y = x.ancestors[0], y.ancestors[0]
    if not collision:
        top[1].twin = top[0].twin
    return found


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of chain ``a`` come before those of ``b``."""
    shared = min(a.depth, b.depth)
    different = first_difference(a.at(shared), b.at(shared))
    return different[0].letter < different[1].letter if different else a.depth < b.depth


class Repair:
    """The best edits of one conversation for every role that its last turn may have."""

    def __init__(self) -> None:
        self.best: dict[str, tuple[int, Edit]] = {"": (0, Edit("", None, None))}
        self._insert()

    def _offer(self, best: dict, last: str, cost: int, letter: str, turn: tuple[str, str] | None, before: Edit) -> bool:
        if last in best and best[last][0] < cost:
            return False
        edit = Edit(letter, turn, before)
        if last in best and best[last][0] == cost and not comes_first(edit, best[last][1]):
            return False
        best[last] = cost, edit
        return True

    def _insert(self) -> None:
        # After two inserted turns the same roles are open again, so two rounds are enough.
        for _ in range(2):
            for last, (cost, edit) in list(self.best.items()):
                for role in FOLLOWERS[last]:
                    if role in ROLES:
                        self._offer(self.best, role, cost + INSERT, "I", (ROLES[role], ""), edit)

    def add(self, role: str, text: str, fault: str | None) -> None:
        """Go on with the next turn."""
        best: dict[str, tuple[int, Edit]] = {}
        stays = TRUNCATED if fault == "truncated" else 0
        for last, (cost, edit) in self.best.items():
            self._offer(best, last, cost + DELETE, "D", None, edit)
            if fault in ("blank", "duplicate"):
                continue
            for follower in FOLLOWERS[last]:
                if role[:1] == follower:
                    self._offer(best, follower, cost + stays, "K", (role, text), edit)
                if follower in ROLES:
                    self._offer(best, follower, cost + stays + REROLE, "R", (ROLES[follower], text), edit)
        self.best = best
        self._insert()

    def settled(self) -> list[Edit]:
        """The edits that all chains begin with; they are cut off the chains."""
        ends = [edit for _, edit in self.best.values()]
        depth = min(edit.depth for edit in ends)
        nodes = [edit.at(depth) for edit in ends]
        while any(node is not nodes[0] for node in nodes):
            step = max(
                (k for k in range(len(nodes[0].ancestors)) if len({id(n.ancestors[k]) for n in nodes}) > 1), default=0
            )
            nodes = [node.ancestors[step] for node in nodes]
        shared = nodes[0]
        copies = {id(shared): Edit("", None, None)}
        for last, (cost, edit) in self.best.items():
            for node in chain(edit, shared):
                if id(node) not in copies:
                    copies[id(node)] = Edit(node.letter, node.turn, copies[id(node.ancestors[0])])
            self.best[last] = cost, copies[id(edit)]
        return chain(shared)

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of the best repair, and its edits that aren't settled yet."""
        ends = [self.best[last] for last in ("", "a") if last in self.best]
        cost = min(cost for cost, _ in ends)
        found = None
        for _, edit in (end for end in ends if end[0] == cost):
            found = edit if found is None or comes_first(edit, found) else found
        return cost, chain(found)


def chain(end: Edit, start: Edit | None = None) -> list[Edit]:
    """The edits after ``start`` up to ``end``, in order."""
    edits = []
    while end is not start and end.depth:
        edits.append(end)
        end = end.ancestors[0]
    return edits[::-1]


def first_fault(text: str, copy: int) -> str | None:
    """``blank``, ``duplicate`` (``copy`` counts equal turns from 1) or ``truncated``, the first that holds."""
    words = text.rstrip(SPACE)
    if not words:
        return "blank"
    if copy > 1:
        return "duplicate"
    return None if words[-1] in ".!?" else "truncated"


def _edits(rows: Iterator[dict]) -> Iterator[dict]:
    """The edits of one conversation; the last row has ``cost`` and what is wrong with the turns."""
    repair, place, waiting = Repair(), 0, 0
    found = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    before = first = last = None
    numbers = 0
    for row in rows:
        role, text, turn = row["role"], row["text"], row["turn"]
        fault = first_fault(text, row["copy"])
        if fault:
            found[fault] += 1
        found["illegal"] += before is not None and before[:1] + role[:1] not in ("su", "ua", "au")
        before = role
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        repair.add(role, text, fault)
        waiting += 1
        if waiting == SETTLE:
            waiting = 0
            settled = repair.settled()
            yield from (_row(i, edit) for i, edit in enumerate(settled, place))
            place += len(settled)
    cost, rest = repair.finish()
    yield from (_row(i, edit) for i, edit in enumerate(rest, place))
    found["gaps"] = last - first + 1 - numbers if numbers else 0
    yield {"place": place + len(rest), "cost": cost, **found}


def _row(place: int, edit: Edit) -> dict:
    role, text = edit.turn or (None, None)
    return {"place": place, "edit": edit.letter, "role": role, "text": text}


_TEXTS, _NUMBERS = ["edit", "role", "text"], ["place", "cost", "gaps", "blank", "duplicate", "truncated", "illegal"]


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    fields = {"conv_id": first.schema.field("conv_id").type}
    schema = pa.schema({**fields, **dict.fromkeys(_TEXTS, pa.string()), **dict.fromkeys(_NUMBERS, pa.int64())})
    rows = (row for batch in itertools.chain([first], batches) for row in batch.to_pylist())
    edits = (
        {"conv_id": key, **edit} for key, turns in itertools.groupby(rows, itemgetter("conv_id")) for edit in _edits(turns)
    )
    while part := list(itertools.islice(edits, 10_000)):
        yield pa.RecordBatch.from_pylist(part, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns(conv_id, turn, role, text)``.

    One row per edit, in the order of ``place``: ``edit`` and the ``role`` and ``text`` that
    it leaves (null where it deletes). A last row per conversation, without an edit, has
    the ``cost`` and counts of what was wrong: ``gaps`` in the turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` turns, and ``illegal`` neighbours.
    """
    rows = turns.selectExpr(
        "conv_id", "turn::long AS turn", "coalesce(role, ' ') AS role", "coalesce(text, ' ') AS text"
    ).selectExpr("*", "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) AS copy")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    names = [f"{name} string" for name in _TEXTS] + [f"{name} long" for name in _NUMBERS]
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_repair_batches, ", ".join([f"conv_id {conv_type}", *names]))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations(conv_id)``, its ``audit`` (the edits' letters) and a digest.

    ``repaired_sha256`` is taken of the repaired ``role:text``, parted by line feeds.
    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    left = "CASE WHEN role IS NOT NULL THEN concat(role, ':', text) END"
    repaired = (
        repair_conversations(turns)
        .groupBy("conv_id")
        .agg(
            *[F.max(name).alias(name) for name in counts],
            F.expr(f"sort_array(collect_list(struct(place, edit, {left} AS turn))) AS edits"),
        )
    )
    every = conversations.selectExpr("conv_id AS id").distinct()
    return every.join(repaired, F.expr("id <=> conv_id"), "left").selectExpr(
        "id AS conv_id",
        *[f"coalesce({name}, 0) AS {name}" for name in counts],
        "coalesce(array_join(edits.edit, ''), '') AS audit",
        "sha2(coalesce(array_join(edits.turn, '\\n'), ''), 256) AS repaired_sha256",
    )
