"""The stored tables of one deployment, as Parquet folders under one root.

``node`` and ``sensor`` are small dimensions rewritten whole, together, as a new
version that becomes current in one step; ``packet`` and ``packet_data`` are facts partitioned by
``sensor_date``; ``observation`` is partitioned by ``month``; ``quarantine``
keeps every rejected message, line or pair with its reason. Appends add only
rows whose key is new and merges overwrite only the partitions they touch, so
a rerun of a job leaves the tables as they were.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from airweave.functions.joins import without_keys

# Stored layouts, as Spark DDL.
TABLE_DDL = {
    "node": "id BIGINT, node_name STRING, description STRING, active BOOLEAN, lat DECIMAL(6,4), "
            "lon DECIMAL(7,4), attrs STRING, geog STRUCT<lon: DECIMAL(7,4), lat: DECIMAL(6,4), srid: INT>, "
            "stored_id BIGINT, first_seq BIGINT, last_seq BIGINT",
    "sensor": "id BIGINT, node_id BIGINT, name STRING, description STRING, active BOOLEAN, attrs STRING, "
              "stored_id BIGINT, valid_from_seq BIGINT, valid_to_seq BIGINT, last_seq BIGINT",
    "packet": "id BIGINT, node_id BIGINT, insert_ts TIMESTAMP, sensor_ts TIMESTAMP, attrs STRING, "
              "p DOUBLE, t DOUBLE, rh DOUBLE, sensor_date DATE",
    "packet_data": "packet_id BIGINT, sensor_id BIGINT, r1 DOUBLE, r2 BIGINT, volt DOUBLE, sensor_date DATE",
    "observation": "station STRING, pollutant STRING, ts TIMESTAMP, value BIGINT, origin STRING, "
                   "fetch_seq BIGINT, pos BIGINT, month DATE",
    "quarantine": "source STRING, record_key STRING, reason STRING, detail STRING, batch STRING",
}
PARTITIONS = {"packet": ["sensor_date"], "packet_data": ["sensor_date"], "observation": ["month"],
              "quarantine": ["source"]}
# Tables that change together: a job that stops between them leaves the old version of both.
REGISTRY = ("node", "sensor")
VERSION_DDL = "version BIGINT, folder STRING"
# Large tables whose writes are rebalanced by partition before the files are written.
REBALANCED = {"packet", "packet_data", "observation"}


def read_if_present(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, empty if there is none; any other failure is raised."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The limit tells Spark at planning that there are no rows, so joins with them shuffle nothing.
        return spark.createDataFrame([], ddl).limit(0)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the stored tables under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The table's rows; a table never written yet reads as empty."""
        if table not in REGISTRY:
            return read_if_present(spark, self.path(table), TABLE_DDL[table])
        current = self.registry_version(spark)
        if current is None:
            return self.empty(spark, table)
        return spark.read.schema(TABLE_DDL[table]).parquet(self.path(f"registry/{current['folder']}/{table}"))

    def registry_version(self, spark: SparkSession) -> Row | None:
        """The newest complete version of the registry tables."""
        versions = read_if_present(spark, self.path("registry_versions"), VERSION_DDL)
        return versions.orderBy(F.desc("version"), "folder").first()

    def write_registry(self, spark: SparkSession, node: DataFrame, sensor: DataFrame) -> None:
        """Replace both registry tables: they become current when their version is recorded."""
        current = self.registry_version(spark)
        version = 1 + (current["version"] if current else 0)
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        for table, frame in zip(REGISTRY, (node, sensor)):
            columns = self.empty(spark, table).columns
            frame.select(*columns).write.parquet(self.path(f"registry/{folder}/{table}"))
        recorded = spark.createDataFrame([(version, folder)], VERSION_DDL).coalesce(1)
        recorded.write.mode("append").parquet(self.path("registry_versions"))

    def empty(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.createDataFrame([], TABLE_DDL[table])

    def write(self, frame: DataFrame, table: str, mode: str, whole: bool = False) -> None:
        """Write ``frame`` in the table's layout; ``overwrite`` replaces touched partitions
        only, or the ``whole`` table.

        Fact rows are rebalanced on the partition columns first: adaptive
        execution then writes files of a useful size, grouping a date's rows
        into few files and splitting a date that is too large for one task.
        """
        columns = frame.sparkSession.createDataFrame([], TABLE_DDL[table]).columns
        partitions = PARTITIONS.get(table, [])
        rows = frame.select(*columns)
        if table in REBALANCED:
            rows = rows.hint("rebalance", *partitions)
        replaced = "static" if whole else "dynamic"
        rows.write.mode(mode).option("partitionOverwriteMode", replaced).partitionBy(*partitions).parquet(self.path(table))


def create_tables(spark: SparkSession, root: str, reset: bool = False) -> Warehouse:
    """Create every stored table that is absent, or drop and recreate them all with ``reset``.

    Creating writes an empty table with its schema (Spark's ``ignore`` mode
    leaves an existing table untouched); ``reset`` overwrites each table with
    an empty one.
    """
    warehouse = Warehouse(root)
    for table in TABLE_DDL:
        if table not in REGISTRY:
            warehouse.write(warehouse.empty(spark, table), table, "overwrite" if reset else "ignore", whole=True)
    if reset or warehouse.registry_version(spark) is None:
        warehouse.write_registry(spark, *(warehouse.empty(spark, table) for table in REGISTRY))
    return warehouse


def append_new(spark: SparkSession, warehouse: Warehouse, table: str, rows: DataFrame, key: list[str]) -> None:
    """Append the rows whose ``key`` the table does not hold yet (a rerun appends nothing).

    When the key includes the partition column, dynamic partition pruning
    limits the anti-join to the partitions the new rows fall in.
    """
    warehouse.write(without_keys(rows, warehouse.read(spark, table), key), table, "append")


def quarantine(spark: SparkSession, warehouse: Warehouse, source: str, rejects: DataFrame, key: str,
               batch: str = "") -> None:
    """Record rejected records with their reason; a record already quarantined is not added again."""
    rows = rejects.select(
        F.lit(source).alias("source"), F.col(key).cast("string").alias("record_key"), "reason",
        (F.col("detail") if "detail" in rejects.columns else F.lit(None)).cast("string").alias("detail"),
        F.lit(batch).alias("batch"),
    ).dropDuplicates(["record_key"])
    append_new(spark, warehouse, "quarantine", rows, ["source", "record_key"])


def describe_tables(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per stored table: its columns, partition columns and current row count."""
    from functools import reduce

    rows = []
    for table, ddl in TABLE_DDL.items():
        frame = warehouse.read(spark, table)
        rows.append(frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(", ".join(frame.columns)).alias("columns"),
            F.lit(", ".join(PARTITIONS.get(table, []))).alias("partitioned_by"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), rows)
