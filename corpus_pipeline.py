"""From raw documents to training tokens, in stages that each work on what the last one kept.

Every stage takes ``(spark, docs, folder)`` with ``docs`` the documents so far and
``folder`` the tables, and returns documents with the same columns; the last one
returns tokens. ``run`` writes each stage's result as Parquet and reads it back,
so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.bpe import encode_documents
from airweave.llm.contamination import remove_benchmark_text
from airweave.llm.lines import without_repeated_lines
from airweave.llm.quality import keep_good_documents
from airweave.llm.similarity import without_near_duplicates
from airweave.llm.tables import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules certified on the labelled ones."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that stand elsewhere before; those with nothing left go."""
    cut = without_repeated_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    return with_length(cut.select("doc.*"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return with_length(remove_benchmark_text(docs, read_table(spark, folder, "benchmark")))


def document_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` of every document."""
    return encode_documents(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark_decontamination", uncontaminated_documents),
    ("token_encoding", document_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the documents in ``folder`` that all stages keep."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
