"""Phrases whose words keep company more often than chance, per language.

Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into words between
spaces and tabs, with A-Z in lower case. Phrases of two to five words are counted as
stripes: every known prefix keys a counter of the words that follow it. Each task counts
the stripes of its texts, and counters of one prefix are merged word by word. A stripe
is kept as one row per prefix and next word, so that the followers of a very common
word are spread over many tasks. One structure gives all that is needed:

* its entries are the phrases one word longer, with their counts;
* an entry's count is the total of the prefix that the phrase makes in the next round;
* its largest entry tells whether a longer phrase covers the prefix.

Only phrases counted often enough go on to the next round, as no phrase is more frequent
than its parts. Tasks know them by a bit table of fixed size. It lets some rare ones
through, whose exact counts then drop them.

Null texts are empty, a null language is ``und``, and every row of the table counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from airweave.llm.tables import read_table, written
from airweave.llm.tokens import followed_by, mixed, name_hashes, slices, split_words

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
MAX_WORDS = 5
# Size of the bit table of frequent phrases: 8 MB.
TABLE_BITS = 1 << 26


class PhraseTable:
    """A set of 64-bit keys in a bit table of fixed size: never misses one, may know others."""

    def __init__(self, keys: DataFrame):
        """Of the column ``key`` of ``keys``; at most ``TABLE_BITS / 64`` numbers reach the driver."""
        slots = f"explode(array(key & {TABLE_BITS - 1}, shiftrightunsigned(key, 32) & {TABLE_BITS - 1})) AS slot"
        filled = keys.selectExpr(slots).groupBy(F.expr("shiftright(slot, 6) AS place"))
        rows = filled.agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")).toPandas()
        self.bits = np.zeros(TABLE_BITS // 64, dtype=np.int64)
        self.bits[rows["place"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)

    def known(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of ``keys`` may be in the set."""
        low, high = keys & np.uint64(TABLE_BITS - 1), (keys >> np.uint64(32)) & np.uint64(TABLE_BITS - 1)
        return (self._bit(low) & self._bit(high)).astype(bool)

    def _bit(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)).astype(np.int64)) & 1


def _keyed_words(batch: pa.RecordBatch) -> tuple:
    """The words of a batch, their languages' codes, the languages, and a key of language and word."""
    languages = pc.fill_null(batch["lang"], "und").dictionary_encode()
    words = split_words(batch["text"], PIECE_ENDS)
    language = languages.indices.to_numpy()[words.rows]
    keys = mixed(name_hashes(words.names)[words.codes] ^ mixed(name_hashes(languages.dictionary))[language])
    return words, language, languages.dictionary, keys


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's words, and of all its words in a row without ``word``."""
    for batch in slices(batches):
        words, language, languages, keys = _keyed_words(batch)
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        totals = np.bincount(language, minlength=len(languages))
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([languages.take(pa.array(language[first])), languages]),
                pa.concat_arrays([pa.array(keys[first].view(np.int64)), pa.nulls(len(languages), pa.int64())]),
                pa.concat_arrays([words.names.take(pa.array(words.codes[first])), pa.nulls(len(languages), pa.string())]),
                pa.array(np.concatenate((counts, totals)), pa.int64()),
            ],
            ["lang", "key", "phrase", "n"],
        )


def _count_followers(size: int, frequent: PhraseTable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the stripes of frequent prefixes of ``size`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _, _, keys = _keyed_words(batch)
            prefixes = keys
            for place in range(1, size):
                prefixes = followed_by(prefixes[:-1], keys[place:])
            known = frequent.known(prefixes)
            # Both the prefix and the phrase without its first word have to be frequent.
            starts = np.flatnonzero(known[:-1] & known[1:] & (words.pieces[:-size] == words.pieces[size:]))
            prefixes, followers = prefixes[starts], keys[starts + size]
            _, first, counts = np.unique(followed_by(prefixes, followers), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [prefixes[first].view(np.int64), followers[first].view(np.int64), counts.astype(np.int64)],
                ["prefix", "follower", "n"],
            )

    return count


@F.pandas_udf(LongType())
def _phrase_key(prefix: pd.Series, follower: pd.Series) -> pd.Series:
    keys = followed_by(prefix.to_numpy().view(np.uint64), follower.to_numpy().view(np.uint64))
    return pd.Series(keys.view(np.int64))


def frequent_phrases(docs: DataFrame, least: int = 100, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, a`` of all phrases that stand ``least`` times or more in ``docs(lang, text)``,
    single words included, and ``lang, n``: how many words each language has."""
    docs = docs.select("lang", "text")
    counted = docs.mapInArrow(_count_words, "lang string, key long, phrase string, n long")
    counted = counted.groupBy("lang", "key", "phrase").agg(F.sum("n").alias("a"))
    counted = written(counted.where((F.col("a") >= least) | F.col("key").isNull()), "phrase-words")
    totals = counted.where("key IS NULL").selectExpr("lang", "a AS n")
    words = counted.where("key IS NOT NULL")
    levels = [words]
    for size in range(1, max_words):
        followers = _count_followers(size, PhraseTable(levels[-1]))
        stripes = docs.mapInArrow(followers, "prefix long, follower long, n long")
        stripes = stripes.groupBy("prefix", "follower").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        longer = (
            stripes.join(levels[-1].selectExpr("key AS prefix", "lang", "phrase AS head"), "prefix")
            .join(words.selectExpr("key AS follower", "phrase AS word"), "follower")
            .select("lang", _phrase_key("prefix", "follower").alias("key"), F.concat_ws(" ", "head", "word").alias("phrase"), "a")
        )
        levels.append(written(longer, "phrase-stripes"))
    sized = [level.selectExpr("lang", "phrase", f"{size} AS size", "a") for size, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, sized), totals


def without_covered(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """``phrases`` without those that a longer one covers: it stands ``percent`` of 100 times as often, or more.

    A phrase inside any such longer one is also inside one that has a single word more.
    """
    parts = """explode(array(
        substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1),
        substring(phrase, length(substring_index(phrase, ' ', 1)) + 2))) AS phrase"""
    longest = phrases.where("size > 1").selectExpr("lang", parts, "a AS longer")
    longest = longest.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    joined = phrases.join(longest, ["lang", "phrase"], "left")
    return joined.where(f"longer IS NULL OR 100 * longer < {percent} * a").drop("longer")


def scored_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase of two words or more that no longer one covers.

    Cut in two anywhere, a phrase scores how many times as often it stands as its parts
    would meet by chance, in thousandths; the lowest-scoring cut counts, the first of equals.
    """
    known = phrases.select("lang", "phrase", "a")
    cuts = (
        without_covered(phrases)
        .where("size > 1")
        .selectExpr("lang", "phrase", "a", "split(phrase, ' ') AS words", "explode(sequence(1, size - 1)) AS cut")
        .selectExpr(
            *["lang", "phrase", "a", "cut", "array_join(slice(words, 1, cut), ' ') AS head"],
            "array_join(slice(words, cut + 1, size(words)), ' ') AS tail",
        )
        .join(known.selectExpr("lang", "phrase AS head", "a AS l"), ["lang", "head"])
        .join(known.selectExpr("lang", "phrase AS tail", "a AS r"), ["lang", "tail"])
        .join(totals, "lang")
    )
    # Products of 38 digits at most: exact for counts up to 10^16.
    wide = "CAST({} AS DECIMAL(16, 0))".format
    score = f"(CAST(1000 AS DECIMAL(4, 0)) * {wide('a')} * {wide('n')}) DIV ({wide('l')} * {wide('r')})"
    lowest = cuts.withColumn("score", F.expr(score)).groupBy("lang", "phrase", "a", "n")
    return lowest.agg(F.expr("min(struct(score, cut, l, r)) AS low")).selectExpr(
        "lang", "phrase", "a", "low.l", "low.r", "n", "low.score"
    )


def best_collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by score, then by count, then in the order of their bytes."""
    phrases, totals = frequent_phrases(docs, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(phrases, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.selectExpr("lang", "rank::long AS rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of every language in ``documents``."""
    return best_collocations(read_table(spark, folder, "documents"))
