"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets word statistics and a score per rule. Two base limits hold
for all: at least 50 words, and at most half of them in repeated three-word
windows. Each further rule rejects documents whose score is above a cutoff,
chosen per stratum (language) from labelled documents:

* For a cutoff, the wrongly rejected good documents are counted. An exact
  binomial tail says how unlikely so few are if the true share were
  ``max_false_rejection``; the cutoff is certified when that is below the
  error level, divided by the number of strata and rules tested.
* Cutoffs are tried from the loosest to the strictest and the trial stops at the
  first that fails, which needs no further correction.
* Of the certified cutoffs, the one that tells bad from good documents best is
  used, the loosest of equals. Without one, the rule rejects nothing there.

Null and empty texts have no words and fail the base limits. Documents without
a language are a stratum of their own. A document labelled more than once is
good only if all its labels say so. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.tables import read_table, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Score of each rule from the statistics in column s, and its cutoffs from the loosest to the strictest.
RULES = {
    "symbols": ("s.n_symbols / s.n_words", [2.0, 1.0, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05]),
    "word_length": ("s.word_chars / s.n_words", [20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0, 6.5]),
    "repeated_words": ("s.n_repeat_words / s.n_words", [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1]),
    "repeated_lines": ("s.n_dup_lines / s.n_words", [0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02]),
}

# One plain separator splits several times faster than a character class.
_WORDS = "array_remove(split(translate(_text, '\\t\\n\\u000B\\u000C\\r', '     '), ' '), '')"


def with_statistics(docs: DataFrame, name: str = "s") -> DataFrame:
    """``docs`` with a struct column ``name`` of word statistics of ``text``.

    ``n_repeat_words`` counts the words in three-word windows that occur twice
    or more in the text. Windows are compared by 64-bit hash within a document.
    """
    columns = [F.col(f"_doc.{c}").alias(c) for c in docs.columns]
    return (
        docs.select(F.struct("*").alias("_doc"), F.expr("coalesce(text, '')").alias("_text"))
        .selectExpr("*", f"{_WORDS} AS _words")
        .selectExpr(
            "*",
            "transform(_words, word -> xxhash64(word)) AS _hashes",
            "filter(split(_text, '\n'), line -> line RLIKE '[^ \\\\t-\\\\r]') AS _lines",
        )
        .selectExpr(
            "*",
            # Neighbours are zipped: looking elements up by index in a lambda is far slower.
            """slice(zip_with(
                zip_with(_hashes, slice(_hashes, 2, size(_hashes)), (a, b) -> xxhash64(a, b)),
                slice(_hashes, 3, size(_hashes)),
                (ab, c) -> xxhash64(ab, c)), 1, greatest(size(_hashes) - 2, 0)) AS _windows""",
        )
        .selectExpr(
            "*",
            # Sorted only where some window repeats.
            """CASE WHEN size(array_distinct(_windows)) < size(_windows)
                THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) ELSE array() END AS _sorted""",
        )
        .selectExpr(
            "*",
            """array_distinct(flatten(zip_with(_sorted, slice(_sorted, 2, size(_sorted)),
                (a, b) -> CASE WHEN a.h = b.h THEN array(a.i, a.i + 1, a.i + 2, b.i, b.i + 1, b.i + 2)
                    ELSE array() END))) AS _repeated""",
        )
        .select(
            *columns,
            F.expr(
                """struct(
                    size(_words)::long AS n_words,
                    length(array_join(_words, ''))::long AS word_chars,
                    regexp_count(_text, '[#*$%&|<>]')::long AS n_symbols,
                    (size(_lines) - size(array_distinct(_lines)))::long AS n_dup_lines,
                    size(_repeated)::long AS n_repeat_words)"""
            ).alias(name),
        )
    )


def base_failed() -> Column:
    """Whether the statistics in column ``s`` break a base limit."""
    return F.expr(f"s.n_words < {MIN_WORDS} OR 100 * s.n_repeat_words > {MAX_REPEATED_PERCENT} * s.n_words")


def _binomial_tail(n: str, k: str, share: float) -> str:
    """SQL for P(X <= k), X binomial of ``n`` trials at ``share``; 1 where k is above the mean."""
    return f"""CASE WHEN {k} > {n} * {share} THEN 1D ELSE aggregate(
        sequence(0, {k}),
        struct({n} * ln(1 - {share}D) AS term, 0D AS total),
        (acc, i) -> struct(
            acc.term + ln(greatest({n} - i, 1) / (i + 1)) + ln({share}D / (1 - {share}D)) AS term,
            acc.total + exp(acc.term) AS total),
        acc -> acc.total) END"""


def certified_cutoffs(
    statistics: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """``stratum, cutoffs map<rule, cutoff>`` from ``statistics(doc_id, lang, s)`` and ``labels(doc_id, quality)``."""
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).where("good IS NOT NULL")
    counts = [
        f"""struct('{rule}' AS rule, {step} AS step, {cutoff}D AS cutoff,
            count_if(good AND {score} > {cutoff}D) AS good_rejected,
            count_if(NOT good AND {score} > {cutoff}D) AS bad_rejected)"""
        for rule, (score, cutoffs) in RULES.items()
        for step, cutoff in enumerate(cutoffs)
    ]
    tested = (
        statistics.where(~base_failed())
        .join(good, "doc_id")
        .groupBy(F.expr("coalesce(lang, '') AS stratum"))
        .agg(
            F.expr("count_if(good) AS n_good"),
            F.expr("count_if(NOT good) AS n_bad"),
            F.expr(f"array({', '.join(counts)}) AS trials"),
        )
        .selectExpr("*", "count(*) OVER () AS n_strata")
        .selectExpr("stratum", "n_good", "n_bad", "n_strata", "inline(trials)")
    )
    level = f"{error}D / (n_strata * {len(RULES)})"
    return (
        tested.selectExpr("*", f"{_binomial_tail('n_good', 'good_rejected', max_false_rejection)} <= {level} AS passed")
        .selectExpr("*", "every(passed) OVER (PARTITION BY stratum, rule ORDER BY step) AS certified")
        .selectExpr("*", "bad_rejected / greatest(n_bad, 1) - good_rejected / greatest(n_good, 1) AS gain")
        .where("certified AND gain > 0")
        .groupBy("stratum", "rule")
        .agg(F.expr("max_by(cutoff, struct(gain, -step)) AS cutoff"))
        .groupBy("stratum")
        .agg(F.expr("map_from_entries(collect_list(struct(rule, cutoff))) AS cutoffs"))
    )


def judged(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """``statistics`` (with ``doc_id``, ``lang`` and ``s``) and its columns ``base_failed`` and ``kept``."""
    cutoffs = certified_cutoffs(statistics.select("doc_id", "lang", "s"), labels)
    above = " OR ".join(f"coalesce({score} > cutoffs['{rule}'], false)" for rule, (score, _) in RULES.items())
    verdict = statistics.join(cutoffs, F.expr("coalesce(lang, '') = stratum"), "left")
    kept = f"NOT base_failed AND NOT (CASE WHEN s.n_words > 0 THEN {above} ELSE true END)"
    return verdict.withColumn("base_failed", base_failed()).withColumn("kept", F.expr(kept)).drop("stratum", "cutoffs")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns as they were."""
    whole = with_statistics(docs.select(F.struct("*").alias("doc"), "doc_id", "lang", "text")).drop("text")
    return judged(written(whole, "quality-documents"), labels).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    statistics = written(with_statistics(docs).drop("text"), "quality-statistics")
    return judged(statistics, read_table(spark, folder, "labels")).select("doc_id", "s.*", "base_failed", "kept")
