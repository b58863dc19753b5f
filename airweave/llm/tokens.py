"""Texts of a batch split into words, each word as a number, with Arrow's own functions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# So many bytes of text are split at once.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of some texts, one after the other."""

    codes: np.ndarray
    """For every word its place in ``names``."""
    names: pa.StringArray
    """The distinct words."""
    pieces: np.ndarray
    """For every word the number of its piece, counted through all texts."""
    rows: np.ndarray
    """For every word the number of its text."""


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into parts of about ``SLICE_BYTES``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.StringArray, ends: str = "") -> Words:
    """The words of ``texts`` (null: empty) between ASCII white space, with A-Z in lower case.

    The characters of ``ends`` (ASCII) part words as well, and pieces.
    """
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[ord(end) for end in ends]] = ord("\n")
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return Words(np.array([], np.int32), texts, np.array([], np.int64), np.array([], np.int64))
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    mapped = table[np.frombuffer(data or b"", dtype=np.uint8)[edges[0] : edges[-1]]]
    texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer(edges - edges[0]), pa.py_buffer(mapped))
    if ends:
        parts = pc.split_pattern(texts, "\n")
        texts, rows = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    parts = pc.ascii_split_whitespace(texts)
    words, pieces = parts.flatten(), pc.list_parent_indices(parts)
    full = pc.not_equal(words, "")
    coded = pc.filter(words, full).dictionary_encode()
    pieces = pc.filter(pieces, full).to_numpy()
    return Words(coded.indices.to_numpy(), coded.dictionary, pieces, rows[pieces] if ends else pieces)


def name_hashes(names: pa.Array) -> np.ndarray:
    """A 64-bit hash of every text in ``names``."""
    return pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (64 bits, unsigned) with every bit spread over the number; different ones stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def followed_by(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of the word sequences hashed in ``before`` with one more word each."""
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + word)
