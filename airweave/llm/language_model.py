"""Log-probabilities of texts under a smoothed n-gram model of the corpus, read off a backoff automaton.

A text's tokens are its words between ASCII white space, with A-Z in lower case, and one
end. Single tokens have add-0.1 probabilities, with one more token for the unknown.
Behind a context that stands ``c`` times in the training texts, a token that follows it
``k`` times has the probability ``(k + MIX * p) / (c + MIX)``, where ``p`` is its
probability behind the context without its first token.

In the automaton every context seen in training is a state. An arc for each token seen
behind it bears the token's log-probability. For all others a failure arc leads to the
shorter context, at the price of the share that smoothing sets aside. One pass over a
text from left to right carries the state along and adds up the weights.

The model grows with the corpus, so no task ever holds all of it:

1. Texts are dealt into parts of about ``PART_BYTES``. Each part lists its distinct
   n-grams and how often its training texts have them.
2. The lists meet by ranges of n-gram hashes. There, the counts are added up over the
   corpus, and every part is told the totals of its own n-grams.
3. Each part builds the section of the automaton that its texts can reach.

Null texts are empty: they have only an end. Repeated rows count and are scored
repeatedly. ``doc_id`` only spreads the rows, and may be null.
"""

from __future__ import annotations

from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.tables import read_table
from airweave.llm.tokens import followed_by, name_hashes, split_words

# Tokens in an n-gram.
ORDER = 2
# How many observations the probability behind the shorter context is worth.
MIX = 300.0
# Added to the count of every single token.
ADDED = 0.1
PART_BYTES = 4 << 20
# So many parts' n-grams are added up in one range of hashes.
PARTS_PER_RANGE = 8


class Grams(NamedTuple):
    """The distinct n-grams of one length in some texts, sorted by hash."""

    keys: np.ndarray
    """Their hashes."""
    first: np.ndarray
    """The token at which each stands first."""
    places: np.ndarray
    """For every token of the texts the number of the n-gram that starts there, or -1."""


def list_grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[Grams]]:
    """For every token of ``texts`` the number of its text, and the n-grams of 1 to ``order`` tokens."""
    words = split_words(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()))
    sizes = np.bincount(words.rows, minlength=len(texts)) + 1
    rows = np.repeat(np.arange(len(texts)), sizes)
    # No word is a line feed, so it can stand for the end.
    hashes = np.full(len(rows), name_hashes(pa.array(["\n"]))[0])
    hashes[np.arange(len(words.rows)) + words.rows] = name_hashes(words.names)[words.codes]
    keys, found = hashes, []
    for length in range(1, order + 1):
        if length > 1:
            keys = followed_by(keys[:-1], hashes[length - 1 :])
        inside = np.flatnonzero(rows[: len(keys)] == rows[length - 1 :])
        distinct, first, numbers = np.unique(keys[inside], return_index=True, return_inverse=True)
        places = np.full(len(rows), -1)
        places[inside] = numbers
        found.append(Grams(distinct, inside[first], places))
    return rows, found


def own_counts(gram: Grams, training: np.ndarray) -> np.ndarray:
    """How often each n-gram starts at a token for which ``training`` holds."""
    starts = gram.places[training & (gram.places >= 0)]
    return np.bincount(starts, minlength=len(gram.keys))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all first bytes before all second ones: small numbers then compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(values: pa.ChunkedArray) -> list[np.ndarray]:
    planes = [np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(8, -1) for value in values]
    return [np.ascontiguousarray(plane.T).view(np.int64).ravel() for plane in planes]


def _range_edges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes starts in the sorted ``keys``, and their end."""
    starts = [(i << 64) // ranges for i in range(ranges)]
    return np.append(np.searchsorted(keys, np.array(starts, dtype=np.uint64)), len(keys))


class Automaton:
    """The states and arcs that the texts behind ``grams`` can reach.

    ``counts`` has each n-gram's count in all training texts, by length; ``n_tokens`` and
    ``n_distinct`` are the totals of single tokens there.
    """

    def __init__(self, grams: list[Grams], counts: list[np.ndarray], n_tokens: int, n_distinct: int):
        size = len(grams[0].keys)
        total = n_tokens + ADDED * (n_distinct + 1)
        share = (counts[0] + ADDED) / total
        self.base = np.log10(share)
        # State 0 is the start; then each n-gram that can be a context has its own, longer ones after shorter ones.
        states = np.where((counts[0] > 0) & (len(grams) > 1), np.arange(size) + 1, 0)
        failures, prices = [np.array([0])], [np.array([0.0])]
        keys, weights, targets = [np.arange(size)], [self.base], [states]
        shorter = np.zeros(size, dtype=np.int64)
        for length in range(2, len(grams) + 1):
            gram, before = grams[length - 1], grams[length - 2]
            context, rest = before.places[gram.first], before.places[gram.first + 1]
            failures.append(shorter)
            prices.append(np.log10(MIX / (counts[length - 2] + MIX)))
            share = (counts[length - 1] + MIX * share[rest]) / (counts[length - 2][context] + MIX)
            seen = np.flatnonzero(counts[length - 1])
            token = grams[0].places[gram.first + length - 1]
            keys.append(states[context][seen] * size + token[seen])
            weights.append(np.log10(share[seen]))
            # The longest n-grams lead on to the state without their first token.
            shorter = states[rest]
            first_state = sum(len(f) for f in failures)
            states = np.arange(len(gram.keys)) + first_state if length < len(grams) else shorter
            targets.append(states[seen])
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(sum(map(len, keys))), strict=True))
        self.weights = array("d", np.concatenate(weights).tobytes())
        # States are stored times the number of tokens, ready to be added to a token.
        self.targets = array("q", (np.concatenate(targets) * size).tobytes())
        self.failures = array("q", (np.concatenate(failures) * size).tobytes())
        self.prices = array("d", np.concatenate(prices).tobytes())
        self.size = size

    def score(self, tokens: list[int]) -> float:
        """The log-probability (base 10) of a text's tokens."""
        arcs, weights, targets, size = self.arcs, self.weights, self.targets, self.size
        state, total = 0, 0.0
        for token in tokens:
            while (arc := arcs.get(state + token)) is None:
                total += self.prices[state // size]
                state = self.failures[state // size]
            total += weights[arc]
            state = targets[arc]
        return total


def score_texts(docs: DataFrame, trains: str, order: int = ORDER, part_bytes: int = PART_BYTES) -> DataFrame:
    """Scores of every text of ``docs(doc_id, text)`` under the model of those for which ``trains`` (SQL) holds.

    Returns ``doc_id, trains, n_tokens, n_known, train_tokens, base_score, score``: the text's
    tokens, those that training texts have, all tokens of these, and the log-probability
    (base 10) by single tokens and by the automaton.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    ranges = parts // PARTS_PER_RANGE + 1
    dealt = docs.selectExpr(
        "doc_id", "text", f"coalesce({trains}, false) AS trains", f"pmod(xxhash64(doc_id, text), {parts}) AS part"
    )

    def ask(table: pa.Table) -> pa.Table:
        rows, found = list_grams(table["text"], order)
        training = table["trains"].to_numpy()[rows]
        messages = []
        for length, gram in enumerate(found, 1):
            counts = own_counts(gram, training)
            edges = _range_edges(gram.keys, ranges)
            for number, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                # Sorted keys are sent as steps from one to the next.
                steps = np.diff(gram.keys[start:end], prepend=np.uint64(0))
                messages.append((length, number, _packed(steps.view(np.int64)), _packed(counts[start:end])))
        lengths, numbers, keys, counts = zip(*messages, strict=True)
        part = pa.repeat(table["part"][0], len(messages))
        return pa.table({"part": part, "length": lengths, "number": numbers, "keys": keys, "counts": counts}, ASKED)

    def answer(table: pa.Table) -> pa.Table:
        keys, counts = [np.cumsum(steps) for steps in _unpacked(table["keys"])], _unpacked(table["counts"])
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, np.concatenate(counts)).astype(np.int64)
        per_part = np.split(totals[places], np.cumsum([len(part) for part in keys])[:-1])
        elsewhere = [_packed(total - own) for total, own in zip(per_part, counts, strict=True)]
        n = table.num_rows
        known = {"n_tokens": [int(totals.sum())] * n, "n_distinct": [int(np.count_nonzero(totals))] * n}
        return pa.table({**{c: table[c] for c in ("part", "length", "number")}, "elsewhere": elsewhere, **known}, ANSWERED)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, found = list_grams(table["text"], order)
        answers = answers.sort_by([("length", "ascending"), ("number", "ascending")])
        lengths = answers["length"].to_numpy()
        single = answers.filter(pa.array(lengths == 1))
        n_tokens, n_distinct = (pc.sum(single[name]).as_py() for name in ("n_tokens", "n_distinct"))
        training = table["trains"].to_numpy()[rows]
        counts = [
            own_counts(gram, training) + np.concatenate(_unpacked(answers["elsewhere"].filter(pa.array(lengths == length))))
            for length, gram in enumerate(found, 1)
        ]
        automaton = Automaton(found, counts, n_tokens, n_distinct)
        tokens = found[0].places
        n = table.num_rows
        ends = np.cumsum(np.bincount(rows, minlength=n))
        scores = [
            automaton.score(tokens[start:end].tolist()) for start, end in zip([0, *ends[:-1]], ends, strict=True)
        ]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "trains": table["trains"],
                "n_tokens": np.bincount(rows, minlength=n),
                "n_known": np.bincount(rows, counts[0][tokens] > 0, n).astype(np.int64),
                "train_tokens": np.full(n, n_tokens),
                "base_score": np.bincount(rows, automaton.base[tokens], n),
                "score": scores,
            }
        )

    asked = dealt.groupBy("part").applyInArrow(ask, "part long, length int, number long, keys binary, counts binary")
    answered = asked.groupBy("length", "number").applyInArrow(
        answer, "part long, length int, number long, elsewhere binary, n_tokens long, n_distinct long"
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("part").cogroup(answered.groupBy("part")).applyInArrow(score, schema)


_NAMES = [("part", pa.int64()), ("length", pa.int32()), ("number", pa.int64())]
ASKED = pa.schema([*_NAMES, ("keys", pa.binary()), ("counts", pa.binary())])
ANSWERED = pa.schema([*_NAMES, ("elsewhere", pa.binary()), ("n_tokens", pa.int64()), ("n_distinct", pa.int64())])


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a model of nine tenths of ``documents``; the others are held out."""
    scored = score_texts(read_table(spark, folder, "documents"), "crc32(string(doc_id)) % 10 != 0")
    return scored.withColumn("trains", ~F.col("trains")).withColumnRenamed("trains", "held_out")
