"""Scores against probabilities computed one by one, and on held-out texts."""

import math
import random
import re
from collections import Counter

import pytest

from airweave.llm.language_model import ADDED, MIX, score_texts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return [*re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER)), "\n"]


class PlainModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        for text in texts:
            words = tokens(text)
            for size in range(1, order + 1):
                self.counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
        single = [n for gram, n in self.counts.items() if len(gram) == 1]
        self.n_tokens, self.n_distinct = sum(single), len(single)

    def share(self, gram):
        if len(gram) == 1:
            return (self.counts[gram] + ADDED) / (self.n_tokens + ADDED * (self.n_distinct + 1))
        return (self.counts[gram] + MIX * self.share(gram[1:])) / (self.counts[gram[:-1]] + MIX)

    def score(self, text, order):
        words = tokens(text)
        return sum(math.log10(self.share(tuple(words[max(0, i - order + 1) : i + 1]))) for i in range(len(words)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_plain_probabilities(spark, order):
    rng = random.Random(order)
    words = ["The", "the", "cat", "sat", "ñ", "É", "on", "mat."] + [f"w{i}" for i in range(40)]
    texts = [rng.choice([" ", "\t\n"]).join(rng.choices(words[: 4 + i % 44], k=rng.randrange(30))) for i in range(200)]
    texts += [None, "", " \n", "unknown words", "the cat " * 500, "the cat " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(docs, "doc_id % 3 != 0", order, part_bytes=2000).collect()
    model = PlainModel([text for i, text in enumerate(texts) if i % 3], order)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        words = tokens(texts[row["doc_id"]])
        assert row["trains"] == (row["doc_id"] % 3 != 0)
        assert row["train_tokens"] == model.n_tokens
        assert row["n_tokens"] == len(words)
        assert row["n_known"] == sum((word,) in model.counts for word in words)
        assert row["base_score"] == pytest.approx(model.score(texts[row["doc_id"]], 1))
        assert row["score"] == pytest.approx(model.score(texts[row["doc_id"]], order))


def test_held_out_texts_are_likelier_in_context(spark):
    # Invented sentences in which each word mostly sets the next.
    rng = random.Random(7)
    texts = []
    for _ in range(400):
        word, words = rng.randrange(50), []
        for _ in range(40):
            words.append(f"w{word}")
            word = (word * 7 + 3) % 50 if rng.random() < 0.8 else rng.randrange(50)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = score_texts(docs, "doc_id % 10 != 0").where("NOT trains")
    assert held_out.where("score > base_score").count() == held_out.count() == 40


def test_odd_tables(spark):
    schema = "doc_id long, text string, part int, trains string"
    assert score_texts(spark.createDataFrame([], schema), "true").count() == 0
    rows = [(None, "a b", 1, "x"), (None, "a b", 1, "x"), (3, None, 1, None)]
    found = score_texts(spark.createDataFrame(rows, schema), "doc_id IS NULL").collect()
    assert sorted((row["n_tokens"], row["n_known"], row["train_tokens"]) for row in found) == [(1, 1, 6), (3, 3, 6), (3, 3, 6)]
    # No text to learn from.
    alone = score_texts(spark.createDataFrame(rows, schema), "false").where("doc_id = 3").first()
    assert alone["score"] == alone["base_score"] == 0
