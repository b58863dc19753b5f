"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all benchmark items go into one suffix automaton.
Each document then streams through it word by word; the automaton's state and
match length say at every word how long a passage of some item ends there.

A *window* is ``window`` consecutive words of an item, or the whole item when
it is shorter. Every document word inside an occurrence of a window is hit.

Null or empty texts have no words. Repeated items count once per item id.
The automaton is broadcast, so the benchmark must stay under
``MAX_BENCHMARK_CHARS`` in total; a larger one raises ``ValueError`` and has to
be run in parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.tables import read_table

MAX_BENCHMARK_CHARS = 50_000_000

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_NORMALISE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with words in lower case and spaces between them, byte for byte in place."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMALISE)


class SuffixAutomaton:
    """All substrings of the items' word sequences, with the items that hold each."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = []
        for item, words in items:
            if words:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
                coded.append((item, ids))
                self._add(ids)
        self.shortest = min((min(len(ids), window) for _, ids in coded), default=window)
        self.items: list[set[str]] = [set() for _ in self.next]
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, ids in coded:
            self._mark(item, ids)

    def _add(self, ids: list[int]) -> None:
        last = 0
        for word in ids:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            self.link[state] = 0
        else:
            below = self.next[at][word]
            self.link[state] = below if self.length[below] == self.length[at] + 1 else self._split(at, word, below)
        return state

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, at: int, word: int, state: int) -> int:
        """A copy of ``state`` for its shorter strings, entered from ``at`` and the suffixes of ``at``."""
        copy = self._state(self.length[at] + 1, dict(self.next[state]))
        self.link[copy] = self.link[state]
        self.link[state] = copy
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _mark(self, item: str, ids: list[int]) -> None:
        state = 0
        for word in ids:
            state = self.next[state][word]
            at = state
            while at > 0 and item not in self.items[at]:
                self.items[at].add(item)
                at = self.link[at]
        if len(ids) < self.window:
            self.whole.setdefault(state, []).append((len(ids), item))

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans ``[first, end)`` of hit words, in order and apart, and the items whose windows occur."""
        ids = np.array(list(map(self.vocabulary.get, words, repeat(-1))), dtype=np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False]))))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for first, end in edges.reshape(-1, 2).tolist():
            if end - first >= self.shortest:
                self._stream(ids[first:end].tolist(), first, spans, items)
        return spans, items

    def _stream(self, ids: list[int], first: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        following, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for place, word in enumerate(ids, first + 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word not in following[state]:
                continue
            state = following[state][word]
            matched += 1
            if matched < self.shortest:
                continue
            longest = 0
            at = state
            while at > 0:
                if matched >= window and length[link[at]] < window <= length[at]:
                    longest = window
                    items |= self.items[at]
                for size, item in self.whole.get(at, ()):
                    if size <= matched:
                        longest = max(longest, size)
                        items.add(item)
                at = link[at] if self.whole or length[link[at]] >= window else 0
            if longest:
                begin = place - longest
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, place))


def build_automaton(benchmark: DataFrame, window: int) -> SuffixAutomaton:
    """The automaton of ``benchmark(item_id, text)``, after a check of its total size."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"benchmark has {size} characters; run it in parts of at most {MAX_BENCHMARK_CHARS}")
    return SuffixAutomaton(((r.item, normalised(r.text).split()) for r in items.collect()), window)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its words, the spans of hit words and the items found.

    Returns ``doc_id, n_words, spans array<struct<first, end>>, items array<string>``,
    word positions counted from 0 with ``end`` exclusive.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(benchmark, window))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = normalised(text).split()
                spans, items = automaton.value.hits(words)
                rows.append((len(words), [{"first": a, "end": b} for a, b in spans], sorted(items)))
            found = pd.DataFrame(rows, columns=["n_words", "spans", "items"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, spans array<struct<first: long, end: long>>, items array<string>"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages; all its columns stay.

    Hit spans are cut out of ``text``, from the first byte of their first word
    to the last of their last. A document of which more than ``max_coverage``
    of the words are hit is dropped whole. Other texts stay as they are.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(benchmark, window))

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_without_hits(automaton.value, text, max_coverage) for text in batch]
            yield pd.DataFrame(rows, columns=["keep", "text"])

    # Else the filter on the result would have Spark scan each text twice, in Python workers of its own.
    cut = F.pandas_udf(clean, "keep boolean, text string").asNondeterministic()
    marked = docs.select(F.struct("*").alias("doc"), cut("text").alias("cut")).where("cut.keep")
    return marked.select(*[F.col("cut.text") if n == "text" else F.col("doc").getField(n).alias(n) for n in docs.columns])


def _without_hits(automaton: SuffixAutomaton, text: str | None, max_coverage: float) -> tuple[bool, str | None]:
    plain = normalised(text)
    words = plain.split()
    spans, _ = automaton.hits(words)
    if not spans:
        return True, text
    if sum(end - first for first, end in spans) > max_coverage * len(words):
        return False, None
    places = [m.span() for m in _WORD.finditer(plain)]
    raw, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for first, end in spans:
        kept.append(raw[at : places[first][0]])
        at = places[end - 1][1]
    return True, b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its count of words hit by 10-word benchmark windows and a digest of the items."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
