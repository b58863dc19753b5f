"""Set-based checks of the stored tables' declared rules.

The stored schema promises NOT NULL columns, unique keys and foreign keys;
Parquet enforces none of them, so each rule is a DataFrame job that returns
the rows breaking it. Every check is one scan (plus one anti-join for
references) and reports findings, never fixes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NOT NULL columns per stored table, in declared order.
REQUIRED_COLUMNS = {
    "node_registry": ["active", "lat", "lon", "attrs"],
    "sensor_versions": ["node_id", "name", "description", "active", "attrs"],
    "packet_headers": ["node_id", "insert_ts", "sensor_ts", "attrs"],
    "packet_readings": ["packet_id", "sensor_id", "r1", "r2", "volt"],
}

# Unique keys per stored table: (key columns, optional SQL row filter).
UNIQUE_KEYS = [
    ("node_registry", ["id"], None),
    ("node_registry", ["node_name"], "node_name IS NOT NULL"),
    ("sensor_versions", ["id"], None),
    ("sensor_versions", ["node_id", "name"], "active = true"),
    ("packet_headers", ["id"], None),
    ("packet_readings", ["id"], None),
    ("packet_readings", ["packet_id", "sensor_id"], None),
]

# Foreign keys: (child table, child column, parent table); parents are keyed on id.
REFERENCES = [
    ("sensor_versions", "node_id", "node_registry"),
    ("packet_headers", "node_id", "node_registry"),
    ("packet_readings", "packet_id", "packet_headers"),
    ("packet_readings", "sensor_id", "sensor_versions"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required(tables: dict[str, DataFrame], rules: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per stored row and required column holding NULL."""
    rules = rules or REQUIRED_COLUMNS
    found = []
    for name, columns in rules.items():
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
        found.append(
            tables[name].select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                F.explode(missing).alias("column_name"))
        )
    return _union(found)


def _key_text(columns: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def check_unique(tables: dict[str, DataFrame], keys=None) -> DataFrame:
    """One row per key value held by more than one row, with how many rows hold it."""
    found = []
    for name, columns, condition in keys or UNIQUE_KEYS:
        frame = tables[name]
        if condition is not None:
            frame = frame.where(condition)
        repeated = frame.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        found.append(repeated.select(F.lit(name).alias("table_name"), F.lit(",".join(columns)).alias("key_name"),
                                     _key_text(columns).alias("key_value"), "row_count"))
    return _union(found)


def check_references(tables: dict[str, DataFrame], references=None) -> DataFrame:
    """One row per child row whose non-NULL reference has no parent row."""
    found = []
    for child, column, parent in references or REFERENCES:
        parents = tables[parent].select(F.col("id").alias(column)).distinct()
        orphans = tables[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        found.append(orphans.select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                                    F.lit(column).alias("column_name"), F.col(column).alias("missing_value")))
    return _union(found)


def round_coordinate_sql(value: str, precision: int) -> str:
    """A coordinate rounded half away from zero to 4 decimals, as ``decimal(precision, 4)``."""
    return f"try_cast(round({value}, 4) AS DECIMAL({precision},4))"


def coordinate_reason_sql(lat4: str, lon4: str) -> str:
    """NULL when both coordinates are present and in range, else the first failing rule."""
    return (f"CASE WHEN {lat4} IS NULL OR {lon4} IS NULL THEN 'missing coordinate' "
            f"WHEN NOT {lat4} BETWEEN -90 AND 90 THEN 'lat out of range' "
            f"WHEN NOT {lon4} BETWEEN -180 AND 180 THEN 'lon out of range' END")


def node_geography(nodes: DataFrame) -> DataFrame:
    """Each node's point, longitude first, in WGS 84 (SRID 4326), as a struct and as WKT."""
    return nodes.select(
        "id", "node_name", "lon", "lat", F.lit(4326).alias("srid"),
        F.concat(F.lit("POINT("), F.col("lon").cast("string"), F.lit(" "), F.col("lat").cast("string"),
                 F.lit(")")).alias("wkt"),
    )


def active_sensors(sensors: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sensor versions currently fitted (``active`` true; NULL and false are not)."""
    
    names = nodes.select(F.col("id").alias("node_id"), "node_name")
    return (
        sensors.where(F.col("active") == F.lit(True))
        .join(names, "node_id", "left")
        .select(F.col("id").alias("sensor_id"), "node_id", "node_name", F.col("name").alias("slot"), "description")
    )
