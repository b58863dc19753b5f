"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Reads a ``tokenizers`` JSON file whose pre-tokenizer splits by a pattern and
maps bytes to characters, with an end-of-word suffix (``word_bpe_49k.json``).
Merges of a word are found with a segment tree over its adjacent pairs (32
children a node, so that most words need one node): the root names the leftmost
pair of lowest rank, and a merge updates three leaves in logarithmic time, until
no pair can merge.

Null and empty texts have no tokens. Special tokens written in a text become
their ids, as the library does.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"

# Words kept with their tokens in each Python worker; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000

_NO_PAIR = 1 << 62
_FAN_OUT = 32
_BASIC_PLANE = 0x10000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    stand_in = {b: 256 + i for i, b in enumerate(hidden)}
    return [chr(stand_in.get(b, b)) for b in range(256)]


def general_category(major: str, end: int) -> str:
    """Characters below ``end`` of a Unicode category (``L``, ``N``) as ranges for a character class."""
    held = (c for c in range(end) if unicodedata.category(chr(c))[0] == major)
    runs = [[c for _, c in run] for _, run in groupby(enumerate(held), lambda p: p[1] - p[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def compiled(pattern: str, end: int) -> re.Pattern[str]:
    """``pattern`` for ``re`` over characters below ``end``.

    ``re`` has no category classes, and counts four control codes as white space.
    """
    for major in "LN":
        pattern = pattern.replace(rf"\p{{{major}}}", general_category(major, end))
    return re.compile(pattern.replace(r"[^\s", r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))


class WordEncoder:
    """Token ids of words and texts under one vocabulary file."""

    def __init__(self, vocabulary: str) -> None:
        model = json.loads(vocabulary)
        bpe = model["model"]
        ids: dict[str, int] = bpe["vocab"]
        self.size = len(ids)
        suffix = bpe["end_of_word_suffix"] or ""
        self.inner = [ids[c] for c in byte_characters()]
        self.final = [ids[c + suffix] for c in byte_characters()]
        self.merges = {
            ids[left] * self.size + ids[right]: (rank, ids[left + right])
            for rank, (left, right) in enumerate(bpe["merges"])
        }
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        pattern = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Classes that end with the basic plane match several times faster.
        self.split_basic = compiled(pattern, _BASIC_PLANE).findall
        self.beyond_basic = re.compile(f"[{chr(_BASIC_PLANE)}-{chr(sys.maxunicode)}]").search
        self.split_any = compiled(pattern, sys.maxunicode + 1).findall
        self.find_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """``symbols`` after all merges, the leftmost pair of lowest rank first."""
        n = len(symbols)
        merges, size = self.merges, self.size
        pairs = [merges.get(a * size + b) for a, b in pairwise(symbols)]
        leaves = [pair[0] * n + i if pair else _NO_PAIR for i, pair in enumerate(pairs)]
        levels = [leaves]
        while len(levels[-1]) > _FAN_OUT:
            below = levels[-1]
            levels.append([min(below[i : i + _FAN_OUT]) for i in range(0, len(below), _FAN_OUT)])
        root = levels[-1]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (low := min(root)) < _NO_PAIR:
            i = low % n
            gone = after[i]
            symbols[i] = merged = merges[symbols[i] * size + symbols[gone]][1]
            symbols[gone] = -1
            after[i] = following = after[gone]
            if following < n:
                before[following] = i
                pair = merges.get(merged * size + symbols[following])
                leaves[gone] = _NO_PAIR
                leaves[i] = pair[0] * n + i if pair else _NO_PAIR
            else:
                leaves[i] = _NO_PAIR
            previous = before[i]
            if previous >= 0:
                pair = merges.get(symbols[previous] * size + merged)
                leaves[previous] = pair[0] * n + previous if pair else _NO_PAIR
            if leaves is not root:
                for place in (min(gone, len(leaves) - 1), i, max(previous, 0)):
                    for below, above in pairwise(levels):
                        place //= _FAN_OUT
                        above[place] = min(below[place * _FAN_OUT : (place + 1) * _FAN_OUT])
        return [s for s in symbols if s >= 0]

    def word(self, word: str) -> tuple[int, ...]:
        raw = word.encode("utf-8", "surrogatepass")
        symbols = [self.inner[b] for b in raw]
        symbols[-1] = self.final[raw[-1]]
        ids = tuple(self.merge(symbols) if len(symbols) > 1 else symbols)
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        if len(word) < 100:
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        at = 0
        text = text or ""
        for mark in self.find_special.finditer(text):
            self._plain(text[at : mark.start()], ids)
            ids.append(self.special[mark.group()])
            at = mark.end()
        self._plain(text[at:] if at else text, ids)
        return ids

    def _plain(self, text: str, ids: list[int]) -> None:
        # Letters are lowered one by one: a capital sigma at a word's end becomes a plain one.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known, word = self.known, self.word
        split = self.split_basic if not self.beyond_basic(lowered) else self.split_any
        for part in split(lowered):
            ids += known.get(part) or word(part)

    def decode(self, ids: list[int]) -> str:
        """The tokens as they stand in the vocabulary, with a space between."""
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def _read_vocabulary(path: str | None) -> str:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, token_ids array<int>, decoded string`` of every row of ``docs(doc_id, text)``.

    ``vocabulary`` is a file on the machine that starts the job, by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [encoder.encode(text.as_py()) for text in part.column("text")]
                decoded = [encoder.decode(i) for i in ids]
                columns = [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, token_ids array<int>, decoded string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
