"""Exact removal of long repeated substrings by a distributed merge of sorted suffixes.

Every byte covered by a ``LENGTH``-byte string that also starts anywhere else is
removed, whether in another document or the same one.

Sorting a suffix for every byte would multiply the input, so suffixes start at
anchors only. A window's anchor is the place of its smallest gear hash, which
depends on nothing but the window's own bytes: equal windows have equal anchors at
equal distances. Windows in a row share an anchor, and one suffix serves them all.
Anchors whose surrounding 32 bytes are unique cannot lie in a repeated window
and go first; nothing else is left out.

Anchors with equal texts around them, from their first window's start to their last
one's end, are counted by digest. All their windows are repeated, however many copies
there are, and only one of them is compared with the anchor's other surroundings.

Those suffixes are sorted within their task and exchanged front-coded: each
carries only what differs from the one before, and its place in the run, since an
exchange keeps no order. A loser tree merges the sorted runs
of a bucket. It knows how long a prefix each contender shares with the last
winner and never compares those bytes again. Suffixes that share an anchor's bytes
come out next to each other, and the windows they serve are compared there.

Null texts are empty. A repeated row (equal ``doc_id`` and text) is a second copy of
all its strings. Memory for one anchor text grows with its distinct
surroundings, not with its copies.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.spans import without_spans
from airweave.llm.substrings import gear_hashes, window_maxima
from airweave.llm.tables import read_table, row_key, written

LENGTH = 400
GRAM = 32

# Suffixes merged in one bucket, about, and suffixes sorted into one run.
BUCKET_SUFFIXES = 20_000
RUN_SUFFIXES = 20_000

# Bytes of a text handled at once.
PART = 1 << 22

_SCRAMBLE = np.random.default_rng(61).integers(0, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the windows of each anchor of ``data``, and where the anchor's 32 bytes start."""
    firsts, lasts, places = [], [], []
    for base in range(0, len(data) - LENGTH + 1, PART):
        part = data[base : base + PART + LENGTH - 1]
        hashes = gear_hashes(part)[GRAM - 1 :].astype(np.uint64)
        # The largest value names the smallest hash, and the first place of equal ones.
        ranked = ~((hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64))
        chosen = (~window_maxima(ranked, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins = np.flatnonzero(np.diff(chosen, prepend=-1))
        firsts.append(base + begins)
        lasts.append(base + np.append(begins[1:], len(chosen)) - 1)
        places.append(base + chosen[begins])
    if not firsts:
        return (np.zeros(0, np.int64),) * 3
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(places)


def gram_keys(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place."""
    powers = np.array([pow(_BASE, i, 1 << 64) for i in range(GRAM)], dtype=np.uint64)
    grams = _SCRAMBLE[data[places[:, None] + np.arange(GRAM)]]
    return (grams * powers).sum(axis=1, dtype=np.uint64).view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def find_anchors(docs: DataFrame) -> DataFrame:
    """``key, first, last, place, gram, around`` of every anchor in ``docs(key, text)``.

    ``around`` is a digest of all bytes of the anchor's windows.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                raw = _bytes(text)
                data = np.frombuffer(raw, dtype=np.uint8)
                firsts, lasts, places = anchors(data)
                if len(firsts):
                    bounds = zip(firsts.tolist(), (lasts + LENGTH).tolist(), strict=True)
                    digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in bounds)
                    columns = {"first": firsts, "last": lasts, "place": places, "gram": gram_keys(data, places)}
                    yield pd.DataFrame({"key": key, **columns, "around": np.frombuffer(digests, dtype=np.int64)})

    schema = "key long, first int, last int, place int, gram long, around long"
    return docs.select("key", "text").mapInPandas(find, schema)


def surroundings(found: DataFrame) -> DataFrame:
    """``gram, around, copies, key, first, last, place``: one anchor of each surroundings, and how many have them."""
    one = F.expr("min(struct(key, first, last, place)) AS one")
    return found.groupBy("gram", "around").agg(F.count("*").alias("copies"), one).select(
        "gram", "around", "copies", "one.*"
    )


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix, of which ``start`` bytes are known."""
    end = min(len(a), len(b))
    while start < end:
        x, y = a[start : start + 64], b[start : start + 64]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
            return start + size - (differ.bit_length() + 7) // 8
        start += 64
    return end


class LoserTree:
    """Merges sorted runs of front-coded strings.

    A run yields ``(shared, tail, value)``: how many bytes the string shares with
    the one before, the rest, and what belongs to it. Iteration gives ``(shared,
    string, value)`` in sorted order, ``shared`` with the string given before.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, object]]]) -> None:
        self.runs = runs
        self.texts: list[bytes | None] = [b""] * len(runs)
        self.values: list[object] = [None] * len(runs)
        self.shared = [0] * len(runs)
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._advance(run)

    def _advance(self, run: int) -> None:
        shared, tail, self.values[run] = next(self.runs[run], (0, None, None))
        self.texts[run] = None if tail is None else self.texts[run][:shared] + tail
        self.shared[run] = shared

    def _beats(self, a: int, b: int) -> bool:
        """Whether run ``a`` comes first; the loser then knows what it shares with the winner."""
        x, y = self.texts[a], self.texts[b]
        if x is None or y is None:
            return y is None
        if self.shared[a] != self.shared[b]:
            return self.shared[a] > self.shared[b]
        shared = common_prefix(x, y, self.shared[a])
        first = shared == len(x) or (shared < len(y) and x[shared] < y[shared])
        self.shared[b if first else a] = shared
        return first

    def __iter__(self) -> Iterator[tuple[int, bytes, object]]:
        count = len(self.runs)
        winner = -1
        for run in range(count):
            winner = self._play(run, (run + count) // 2, starting=True)
        while count and self.texts[winner] is not None:
            yield self.shared[winner], self.texts[winner], self.values[winner]
            self._advance(winner)
            winner = self._play(winner, (winner + count) // 2, starting=False)

    def _play(self, run: int, node: int, starting: bool) -> int:
        while node > 0:
            other = self.losers[node]
            if other < 0:
                if starting:
                    self.losers[node] = run
                    return run
            elif not self._beats(run, other):
                self.losers[node], run = run, other
            node //= 2
        return run


_RUN = "bucket int, run long, at int, shared int, tail binary, left binary, key long, first int, copies long"


def sorted_runs(docs: DataFrame, distinct: DataFrame, buckets: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes of ``docs(key, text)`` at anchors of ``distinct`` surroundings."""
    names = ["first", "last", "place", "gram", "copies"]
    places = distinct.groupBy("key").agg(F.collect_set(F.struct(*names)).alias("found"))
    joined = docs.join(places.select("key", *(F.col(f"found.{name}") for name in names)), "key")

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A repeated row gives the same suffixes again.
        held: set[tuple] = set()
        # No other task uses these numbers.
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in batch.itertuples():
                text = _bytes(row.text)
                found = zip(row.first, row.last, row.place, row.gram, row.copies, strict=True)
                for first, last, place, gram, copies in found:
                    suffix = text[place : last + LENGTH]
                    held.add((int(gram) % buckets, suffix, text[first:place], row.key, first, copies))
                if len(held) >= RUN_SUFFIXES:
                    yield _front_coded(held, run)
                    held = set()
                    run += 1
        if held:
            yield _front_coded(held, run)

    return joined.select("key", "text", *names).mapInPandas(sort, _RUN)


def _front_coded(suffixes: set[tuple], run: int) -> pd.DataFrame:
    rows, before, in_bucket = [], b"", -1
    for at, (bucket, suffix, left, key, first, copies) in enumerate(sorted(suffixes)):
        shared = common_prefix(before, suffix, 0) if bucket == in_bucket else 0
        rows.append((bucket, run, at, shared, suffix[shared:], left, key, first, copies))
        before, in_bucket = suffix, bucket
    return pd.DataFrame(rows, columns=["bucket", "run", "at", "shared", "tail", "left", "key", "first", "copies"])


def merge_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans ``key, start, end`` of repeated windows in surroundings without copies, from one bucket in any order."""
    rows = rows.sort_values(["run", "at"])
    runs: dict[int, list] = defaultdict(list)
    columns = (rows[name] for name in ("run", "shared", "tail", "left", "key", "first", "copies"))
    for row in zip(*columns, strict=True):
        runs[row[0]].append((row[1], row[2], row[3:]))
    spans: list[tuple[int, int, int]] = []
    group: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
    for shared, suffix, (left, *owner) in LoserTree([iter(run) for run in runs.values()]):
        if shared < GRAM and group:
            spans += repeated_windows(group)
            group = {}
        group[left, suffix] = tuple(owner)
    spans += repeated_windows(group)
    return pd.DataFrame(spans, columns=["key", "start", "end"])


def repeated_windows(group: dict[tuple[bytes, bytes], tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans covered by windows that occur twice among texts around one anchor.

    ``group`` has the key, first window and number of copies of each text. Spans
    of texts with copies are not given, since those are repeated as a whole.
    """
    if len(group) < 2:
        return
    hashes = [window_hashes(np.frombuffer(left + suffix, dtype=np.uint8)) for left, suffix in group]
    weights = np.repeat([copies for _, _, copies in group.values()], [len(h) for h in hashes])
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    repeated = np.bincount(which, weights=weights)[which] > 1
    at = 0
    for (key, first, copies), own in zip(group.values(), hashes, strict=True):
        flags = repeated[at : at + len(own)]
        at += len(own)
        if copies == 1:
            edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])))).reshape(-1, 2).tolist()
            for begin, end in edges:
                yield key, first + begin, first + end - 1 + LENGTH


def _powers(base: int) -> np.ndarray:
    factors = np.full(4 * LENGTH, base % (1 << 64), dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of every ``LENGTH`` bytes in a row."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_SCRAMBLE[data] * _POWERS[: len(data)])))
    return (sums[LENGTH:] - sums[:-LENGTH]) * _INVERSES[: len(data) - LENGTH + 1]


def repeated_substrings(docs: DataFrame) -> DataFrame:
    """``key, start, end``: spans of ``docs(key, text)`` covered by repeated strings of ``LENGTH`` bytes."""
    found = written(find_anchors(docs), "suffix-anchors")
    common = found.groupBy("gram").count().where("count > 1").select("gram")
    kept = written(found.join(common, "gram", "left_semi"), "suffix-kept")
    distinct = written(surroundings(kept), "suffix-surroundings")
    copied = kept.join(distinct.where("copies > 1").select("gram", "around"), ["gram", "around"], "left_semi")
    whole = copied.select("key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    differing = distinct.groupBy("gram").count().where("count > 1").select("gram")
    compared = distinct.join(differing, "gram", "left_semi")
    runs = sorted_runs(docs, compared, max(1, compared.count() // BUCKET_SUFFIXES))
    return runs.groupBy("bucket").applyInPandas(merge_bucket, "key long, start int, end int").unionByName(whole)


def without_repeated_substrings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept binary`` of every row of ``docs(doc_id, text)``."""
    docs = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text")
    return without_spans(docs, repeated_substrings(docs.select("key", "text")))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, the bytes removed as repeated strings, and a digest of what is kept."""
    found = without_repeated_substrings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
