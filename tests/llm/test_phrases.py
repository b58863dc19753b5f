"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from airweave.llm.phrases import PhraseTable, best_collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        covered = {
            part
            for p, a in candidates.items()
            for size in range(2, len(p))
            for part in (p[i : i + size] for i in range(len(p) - size + 1))
            if a >= found[part]
        }
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                n = totals[lang]
                cuts = [(1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]], n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def found(spark, docs, least, top=2000):
    table = spark.createDataFrame(docs, "lang string, text string")
    return sorted(tuple(row) for row in best_collocations(table, least, top).collect())


def test_equals_a_plain_count(spark):
    rng = random.Random(4)
    words = ["New", "new", "york", "Città", "of", "ñ", "\U0001f600", "the", "a\x1fb", "ÀB"]
    joints = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "\xa0"]
    docs = [
        (rng.choice(["en", "en", "it", None, "und"]), "".join(rng.choice(words[: 3 + i % 8]) + rng.choice(joints) for _ in range(60)))
        for i in range(150)
    ]
    docs += [("en", None), (None, ""), ("it", " .,"), ("en", "to be or not to be " * 300), ("en", "to be or not to be " * 300)]
    assert found(spark, docs, 5) == plain_collocations(docs, 5, 2000)
    assert found(spark, docs, 5, 7) == plain_collocations(docs, 5, 7)


def test_overlapping_repeats_and_clashing_columns(spark):
    table = spark.createDataFrame([("en", "ha ha ha ha", 1, 2)], "lang string, text string, key int, n int")
    rows = best_collocations(table, 2).collect()
    assert [tuple(row) for row in rows] == [("en", 1, "ha ha", 3, 4, 4, 4, 750), ("en", 2, "ha ha ha", 2, 4, 3, 4, 666)]


def test_empty_tables(spark):
    assert found(spark, [], 1) == []
    assert found(spark, [("en", None)], 1) == []


def test_phrase_table_knows_its_keys(spark):
    keys = np.random.default_rng(5).integers(-(1 << 63), 1 << 63, 500)
    table = PhraseTable(spark.createDataFrame([(int(key),) for key in keys], "key long"))
    assert table.known(keys.view(np.uint64)).all()
    assert not table.known(np.arange(1, 500, dtype=np.uint64) * np.uint64(1 << 33)).all()
