"""Cutting byte spans out of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans as maximal runs, in order; spans that touch or overlap become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.concatenate(([True], starts[1:] > ends[:-1])) if len(starts) else np.zeros(0, bool)
    last = np.append(np.flatnonzero(fresh)[1:], len(starts)) - 1
    return starts[fresh], ends[last] if len(starts) else ends


def without_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept binary`` of every row of ``docs(doc_id, key, text)``.

    ``spans(key, start, end)`` holds byte spans of the texts in UTF-8. They are
    merged, and merged spans under ``min_bytes`` stay in the text unless they are all of it.
    """
    per_text = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    per_text = per_text.select("key", "found.start", "found.end")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_cut(*row, min_bytes) for row in zip(batch["text"], batch["start"], batch["end"], strict=True)]
            found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    return docs.join(per_text, "key", "left").select("doc_id", "text", "start", "end").mapInPandas(cut, schema)


def _cut(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None, min_bytes: int) -> tuple:
    raw = (text or "").encode("utf-8", "surrogatepass")
    if starts is None:
        return len(raw), 0, 0, raw
    starts, ends = merged_spans(np.asarray(starts), np.asarray(ends))
    long = ends - starts >= min(min_bytes, len(raw))
    starts, ends = starts[long].tolist(), ends[long].tolist()
    kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)], strict=True))
    return len(raw), len(raw) - len(kept), len(starts), kept
