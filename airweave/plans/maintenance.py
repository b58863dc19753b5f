"""Table maintenance: cascading deletes and id changes, and rebuilding the tables from raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.plans import device_jobs as DJ
from airweave.plans import feed_jobs as FJ
from airweave.plans.warehouse import Warehouse, append_new, create_tables


def cascade_plan(tables: dict[str, DataFrame], names: list[str]) -> dict[str, DataFrame]:
    """The four stored tables without the named nodes, their sensors, packets and those readings.

    Node names match exactly. A reading goes when its packet or its sensor
    goes; readings whose parent was already missing stay.
    """
    nodes, sensors = tables["node_registry"], tables["sensor_versions"]
    headers, readings = tables["packet_headers"], tables["packet_readings"]
    doomed_nodes = nodes.where(F.col("node_name").isin(*names)).select(
        F.col("id").alias("node_id")).distinct()
    doomed_sensors = sensors.join(doomed_nodes, "node_id", "left_semi").select(
        F.col("id").alias("sensor_id"))
    doomed_packets = headers.join(doomed_nodes, "node_id", "left_semi").select(F.col("id").alias("packet_id"))
    return {
        "node_registry": nodes.join(doomed_nodes.withColumnRenamed("node_id", "id"), "id", "left_anti"),
        "sensor_versions": sensors.join(doomed_nodes, "node_id", "left_anti"),
        "packet_headers": headers.join(doomed_nodes, "node_id", "left_anti"),
        "packet_readings": readings.join(doomed_sensors, "sensor_id", "left_anti").join(
            doomed_packets, "packet_id", "left_anti"),
    }


def cascade_delete(spark: SparkSession, tables: dict[str, DataFrame], names: list[str], out_root: str) -> DataFrame:
    """Rewrite the four tables without the deleted rows under ``out_root``; counts per table.

    Facts are written partitioned by sensor date in full, so a date whose
    every packet was deleted has no partition afterwards.
    """
    kept = cascade_plan(tables, names)
    dates = kept["packet_headers"].select(F.col("id").alias("packet_id"), F.to_date("sensor_ts").alias("sensor_date"))
    layouts = {
        "node_registry": (kept["node_registry"], []),
        "sensor_versions": (kept["sensor_versions"], []),
        "packet_headers": (kept["packet_headers"].withColumn("sensor_date", F.to_date("sensor_ts")), ["sensor_date"]),
        "packet_readings": (kept["packet_readings"].join(dates, "packet_id", "left"), ["sensor_date"]),
    }
    reports = []
    for name, (frame, partitions) in layouts.items():
        path = f"{out_root.rstrip('/')}/{name}"
        frame.write.mode("overwrite").partitionBy(*partitions).parquet(path)
        after = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after"))
        before = tables[name].agg(F.count(F.lit(1)).alias("rows_before"))
        reports.append(before.crossJoin(after).select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    report = reduce(lambda a, b: a.unionByName(b), reports)
    return report.withColumn("deleted", F.col("rows_before") - F.col("rows_after"))


def cascade_rekey(tables: dict[str, DataFrame], node_ids: DataFrame | None = None,
                  sensor_ids: DataFrame | None = None, packet_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """Propagate id changes from parents to children, as an ``ON UPDATE CASCADE`` would.

    Each mapping is a DataFrame of ``(old_id, new_id)``: node ids are changed
    in ``node_registry`` and in the ``node_id`` of sensors and packets;
    sensor and packet ids in their tables and in the readings that refer to
    them. Ids without a mapping stay as they are.
    """
    def remap(frame: DataFrame, column: str, mapping: DataFrame | None) -> DataFrame:
        if mapping is None:
            return frame
        pairs = mapping.selectExpr(f"old_id AS {column}", "new_id AS __new_id")
        joined = frame.join(pairs, column, "left")
        return joined.withColumn(column, F.coalesce("__new_id", column)).drop("__new_id").select(*frame.columns)

    return {
        "node_registry": remap(tables["node_registry"], "id", node_ids),
        "sensor_versions": remap(remap(tables["sensor_versions"], "node_id", node_ids), "id", sensor_ids),
        "packet_headers": remap(remap(tables["packet_headers"], "node_id", node_ids), "id", packet_ids),
        "packet_readings": remap(remap(tables["packet_readings"], "sensor_id", sensor_ids), "packet_id", packet_ids),
    }


def fill_tables(spark: SparkSession, warehouse: Warehouse, t: dict[str, DataFrame]) -> None:
    """Load the five tables with the stored registry and facts, and with both station feeds."""
    create_tables(spark, warehouse.root)
    DJ.seed_registry(spark, warehouse, t["node_registry"], t["sensor_versions"])
    headers = t["packet_headers"].withColumn("sensor_date", F.to_date("sensor_ts"))
    append_new(spark, warehouse, "packet", headers, ["id"])
    dates = headers.select(F.col("id").alias("packet_id"), "sensor_date")
    append_new(spark, warehouse, "packet_data", t["packet_readings"].join(dates, "packet_id", "left"),
               ["packet_id", "sensor_id"])
    FJ.combine_feeds_job(spark, warehouse, t)


def rebuild_job(spark: SparkSession, warehouse: Warehouse, t: dict[str, DataFrame]) -> None:
    """Drop and recreate the tables, then load them from the registry snapshot and the raw inputs only.

    Every day and month of the old facts goes, also those that the raw inputs do not reach.
    The job can be run again from the start if it was stopped.
    """
    create_tables(spark, warehouse.root, reset=True)
    DJ.seed_registry(spark, warehouse, t["node_registry"], t["sensor_versions"])
    DJ.message_log_job(spark, warehouse, t["device_messages"])
    FJ.backfill_observations_job(spark, warehouse, t["observation_responses"], t["datastreams"])


# The day each table's rows belong to; registry tables have none.
DAY_OF = {"node": "CAST(NULL AS DATE)", "sensor": "CAST(NULL AS DATE)", "packet": "sensor_date",
          "packet_data": "sensor_date", "observation": "to_date(ts)"}


def daily_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``table_name, day, row_count`` of every table and day that holds rows."""
    counts = [warehouse.read(spark, table).groupBy(F.expr(day).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(table).alias("table_name"), "day", "row_count") for table, day in DAY_OF.items()]
    return reduce(DataFrame.unionByName, counts)
