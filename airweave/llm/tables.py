"""Reading the input tables and cutting lineage with written ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.session import work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Whole texts sent to a Python worker at once: Spark and the worker hold several copies of a batch.
TEXTS_AT_ONCE = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(frame: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    Later jobs start from the files, so nothing is computed twice and a lost
    executor costs only its running tasks. The shuffle files of the write go when
    it ends, as nothing reads them again. Python workers get ``batch_rows`` rows at
    once, or as many as the session says.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    before = {_FREE_SHUFFLES: spark.conf.get(_FREE_SHUFFLES, "false"), _BATCH_ROWS: spark.conf.get(_BATCH_ROWS)}
    spark.conf.set(_FREE_SHUFFLES, "true")
    spark.conf.set(_BATCH_ROWS, str(batch_rows or before[_BATCH_ROWS]))
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    return spark.read.schema(frame.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content: equal rows share it, nulls are allowed."""
    return F.xxhash64(*columns)
