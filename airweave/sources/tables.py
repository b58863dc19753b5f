"""Scans of the input and stored tables.

Every table is read with its explicit schema, so a scan never samples files
to infer types and Catalyst can prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airweave.schemas import INPUT_SCHEMAS
from airweave.session import work_dir


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet``, or a ``name`` folder where there is no such.

    Asks the file system that Spark reads ``root`` with, so it works alike for local and remote roots.
    """
    single = f"{root.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(single)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return single if files.exists(path) else f"{root.rstrip('/')}/{name}"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (unknown tables use the file's own)."""
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, root, name))


def scan_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: scan_table(spark, root, name) for name in names}


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path a file stream source accepts for table ``name``.

    A folder is used as it is; a single ``name.parquet`` file is addressed
    through a glob that matches exactly that file, since a stream source
    lists a folder or a pattern.
    """
    path = table_path(spark, root, name)
    return f"{root.rstrip('/')}/{name}.[p]arquet" if path.endswith(".parquet") else path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the session's work folder and read back.

    Spark knows the size of a written table, so it can decide to broadcast it; a checkpoint's it doesn't.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
