"""Line deduplication by hashed lines and pairs of lines.

Lines with a word are hashed, blank ones skipped, and every two lines in a row form
a pair. Each pair is looked up in a table of the first occurrences (by ``doc_id``,
then place) of all pairs, and deleted if it stands elsewhere before. So every later
run of two or more lines goes as a whole, also if parts of it stood first in
different contexts. Long lines, and texts of one line, are looked up by themselves as
well; a short line alone may be shared by chance and stays. The first occurrence of every line stays, also within one
document.

Lines are compared without white space at their ends. Null texts have no lines.
Repeated rows (equal ``doc_id`` and text) count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.tables import TEXTS_AT_ONCE, read_table, row_key, written

# A line is long from so many words, or so many characters where words are not spaced.
LONG_WORDS = 50
LONG_CHARS = 300

_MIX = np.int64(0x2545F4914F6CDD1D)


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id, key, lines array<long>, long array<boolean>`` of the non-blank lines of ``docs(doc_id, key, text)``."""
    lines = "filter(transform(split(text, '\\\\n'), line -> trim(BOTH ' \\t\\r' FROM line)), line -> line != '')"
    long = (
        f"length(line) >= {LONG_CHARS} OR "
        f"(length(line) >= {2 * LONG_WORDS - 1} AND size(split(line, '\\\\s+')) >= {LONG_WORDS})"
    )
    found = docs.selectExpr(
        "doc_id", "key", f"transform({lines}, line -> struct(xxhash64(line) AS hash, {long} AS long)) AS found"
    )
    return found.where(F.size("found") > 0).selectExpr("doc_id", "key", "found.hash AS lines", "found.long AS long")


def passages(lines: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the passages of a text that are looked up: pairs of lines, and long lines."""
    starts = np.arange(len(lines) - 1)
    alone = np.flatnonzero(long)
    if len(lines) == 1 and not len(alone):
        # A short text is compared with other whole texts only.
        return lines * _MIX, np.array([0]), np.array([1])
    hashes = np.concatenate((lines[:-1] * _MIX + lines[1:], lines[alone]))
    return hashes, np.concatenate((starts, alone)), np.concatenate((starts + 2, alone + 1))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``key, start, end``: runs of non-blank lines of ``docs(doc_id, key, text)`` that stand elsewhere before."""

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                passages(np.asarray(lines), np.asarray(long, dtype=bool))
                for lines, long in zip(batch["lines"], batch["long"], strict=True)
            ]
            counts = [len(hashes) for hashes, _, _ in found]
            rows = batch[["doc_id", "key"]].loc[batch.index.repeat(counts)].reset_index(drop=True)
            hashes, starts, ends = (np.concatenate(part) for part in zip(*found, strict=True))
            yield rows.assign(passage=hashes, start=starts.astype(np.int32), end=ends.astype(np.int32))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, passage long, start int, end int"
    selected = written(line_hashes(docs).mapInPandas(select, schema), "line-passages", TEXTS_AT_ONCE)
    place = "struct(doc_id, key, start, end)"
    first = selected.groupBy("passage").agg(F.expr(f"min({place})").alias("first"), F.count("*").alias("n"))
    later = selected.join(first.where("n > 1"), "passage").where(f"NOT {place} <=> first")
    return later.select("key", "start", "end")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc, n_lines, n_removed``: each row of ``docs`` with later repeated runs of lines deleted from its ``text``.

    ``doc`` is a struct of all its columns, whatever their names. The counts are of
    the non-blank lines before, and of those deleted. Blank lines stay where they are.
    """
    docs = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("key"), "doc_id", "text")
    runs = repeated_runs(docs.select("doc_id", "key", "text"))
    deleted = runs.groupBy("key").agg(F.expr("collect_set(struct(start, end)) AS runs"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_without_lines(text, runs) for text, runs in zip(frame["text"], frame["runs"], strict=True)]
            yield pd.DataFrame(rows, columns=["text", "lines", "removed"])

    joined = docs.join(deleted, "key", "left")
    # Else a filter on the result would have Spark cut each text twice, in Python workers of its own.
    cutter = F.pandas_udf(cut, "text string, lines long, removed long").asNondeterministic()
    result = joined.select("doc", cutter(F.struct("text", "runs")).alias("cut"))
    names = [f.name for f in docs.schema["doc"].dataType]
    columns = [F.col("cut.text") if n == "text" else F.col("doc").getField(n).alias(n) for n in names]
    return result.select(F.struct(*columns).alias("doc"), "cut.lines", "cut.removed").toDF("doc", "n_lines", "n_removed")


def _without_lines(text: str | None, runs: list | None) -> tuple[str | None, int, int]:
    lines = (text or "").split("\n")
    full = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    if runs is None or not len(runs):
        return text, len(full), 0
    gone = {full[i] for run in runs for i in range(run["start"], run["end"])}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(full), len(gone)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that stand elsewhere before, and its count of lines."""
    found = without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_removed", "doc.text")
