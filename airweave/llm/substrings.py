"""Substring deduplication by content-defined chunks.

A gear rolling hash runs over the bytes of every text. A chunk ends where the
hash is the largest within ``RADIUS`` bytes on both sides, so boundaries depend
only on nearby bytes: an insertion moves at most the chunks around it, and a copied
passage has the same chunks wherever it stands. Chunks are ``RADIUS`` bytes long
at least, except at a text's end.

Chunks are deduplicated by digest. The first occurrence, by ``doc_id`` and then
by place, stays; later ones are removed where repeated chunks in a row cover
``min_bytes`` or more, or the whole text, so that short phrases shared by chance stay.

Null texts are empty. Repeated rows (equal ``doc_id`` and text) count as one
text and get equal results. Boundaries follow bytes, not characters, so the kept
text is returned as bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.spans import without_spans
from airweave.llm.tables import read_table, row_key, written

RADIUS = 24
MIN_BYTES = 80

# A fixed random 32-bit number for every byte value.
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: the sum of the last 32 bytes' gear numbers, each shifted by its age."""
    hashes = GEAR[data]
    for age in (1, 2, 4, 8, 16):
        older = hashes[:-age] << np.uint32(age)
        hashes = hashes.copy()
        hashes[age:] += older
    return hashes


def window_maxima(values: np.ndarray, width: int) -> np.ndarray:
    """The largest of ``values[i : i + width]`` for every ``i`` that has so many."""
    span = 1
    while 2 * span <= width:
        values = np.maximum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.maximum(values[:-rest], values[rest:]) if rest else values


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of ``data``, the last at its end."""
    width = 2 * RADIUS + 1
    if len(data) < width:
        return np.array([len(data)] if len(data) else [], dtype=np.int64)
    hashes = gear_hashes(data)
    top = hashes[RADIUS : len(data) - RADIUS] == window_maxima(hashes, width)
    ends = np.flatnonzero(top) + RADIUS + 1
    # Equal hashes, as in long runs of one character, would end chunks at every byte.
    ends = ends[np.diff(ends, prepend=-width) > RADIUS]
    return np.append(ends, len(data)) if not len(ends) or ends[-1] < len(data) else ends


def chunked(docs: DataFrame) -> DataFrame:
    """``doc_id, key, start, length, digest`` of every chunk of ``docs(doc_id, key, text)``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                yield _chunks_of(batch.iloc[first : first + 1000])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, start int, length int, digest long"
    return docs.select("doc_id", "key", "text").mapInPandas(cut, schema)


def _chunks_of(batch: pd.DataFrame) -> pd.DataFrame:
    counts, starts, lengths, digests = [], [], [], []
    for text in batch["text"]:
        raw = (text or "").encode("utf-8", "surrogatepass")
        ends = chunk_ends(np.frombuffer(raw, dtype=np.uint8))
        begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        counts.append(len(ends))
        starts.append(begins)
        lengths.append(ends - begins)
        digests += [
            hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)
        ]
    rows = batch[["doc_id", "key"]].loc[batch.index.repeat(counts)].reset_index(drop=True)
    return rows.assign(
        start=np.concatenate(starts).astype(np.int32),
        length=np.concatenate(lengths).astype(np.int32),
        digest=np.frombuffer(b"".join(digests), dtype=np.int64),
    )


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``key, start, end`` of every chunk of ``docs(doc_id, key, text)`` that occurred before."""
    chunks = written(chunked(docs), "substring-chunks")
    counts = chunks.groupBy("digest").count().where("count > 1").select("digest")
    copied = written(chunks.join(counts, "digest", "left_semi"), "substring-copies")
    place = "struct(doc_id, key, start)"
    first = copied.groupBy("digest").agg(F.expr(f"min({place})").alias("first"))
    later = copied.join(first, "digest").where(f"NOT {place} <=> first")
    return later.selectExpr("key", "start", "start + length AS end")


def without_repeated_chunks(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept binary`` of every row of ``docs(doc_id, text)``."""
    docs = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text")
    return without_spans(docs, repeated_chunks(docs), min_bytes)


def chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, the bytes removed as repeated chunks, and a digest of what is kept."""
    found = without_repeated_chunks(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
