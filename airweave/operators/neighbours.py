"""Nearest nodes on the globe, and each node's daily temperature beside that of its neighbours.

Nodes are points on the unit sphere, sorted into cubes of space: cubes have no
poles and no date line. Of ever smaller cubes, the smallest one around a node
that still holds ``k`` others bounds how far its neighbours can be, so only the
cubes around it, of twice that side, need to be searched. Nodes at one place
are searched as the few with the smallest ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.functions.numeric import exact_decimal
from airweave.operators.readings import packet_measures

EARTH_RADIUS_METRES = 6_371_000
# Cubes have sides of 2, 1, 1/2, ... 2^-SMALLEST, about 100 metres. The one of side 4 holds all nodes.
SMALLEST = 16

_POINT = ["cos(radians(lat)) * cos(radians(lon)) AS x", "cos(radians(lat)) * sin(radians(lon)) AS y",
          "sin(radians(lat)) AS z"]


def _cube(axis: str, level: str) -> str:
    """Number of the cube of side ``2^-level`` along one axis; counted from -1, so that all are positive."""
    return f"CAST(floor(({axis} + 1) * pow(2D, {level})) AS BIGINT)"


def nearest_nodes(nodes: DataFrame, k: int = 3) -> DataFrame:
    """``node_id, neighbour_id, metres``: the ``k`` nearest other nodes of every row of ``nodes(id, lat, lon)``.

    Distances are along the great circle, in whole metres; of equal ones the smaller id wins.
    Nodes without coordinates have no neighbours and are none.
    """
    placed = nodes.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        "id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    points = placed.selectExpr("id", "lat", "lon", *_POINT).checkpoint(eager=True)
    cubes = [f"{_cube(axis, 'level')} AS c{axis}" for axis in "xyz"]
    keys = ["level", "cx", "cy", "cz"]
    levelled = points.selectExpr("*", f"explode(sequence(-2, {SMALLEST})) AS level").selectExpr("*", *cubes)
    full = levelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > k)
    level = levelled.join(full, keys).groupBy("id").agg(F.max("level").alias("found"))
    # One level up, the cubes around the node's own reach further than the found cube's diagonal.
    around = "explode(sequence({0} - 1, {0} + 1)) AS {1}"
    search = (
        points.join(level, "id", "left")
        .selectExpr("id AS node_id", "x AS x0", "y AS y0", "z AS z0", "greatest(coalesce(found, -2) - 1, -2) AS level")
        .selectExpr("*", around.format(_cube("x0", "level"), "cx"))
        .selectExpr("*", around.format(_cube("y0", "level"), "cy"))
        .selectExpr("*", around.format(_cube("z0", "level"), "cz"))
    )
    # More than k + 1 nodes at one place cannot all be neighbours of anyone.
    same_place = Window.partitionBy("lat", "lon").orderBy("id")
    candidates = (
        points.withColumn("place", F.row_number().over(same_place)).where(F.col("place") <= k + 1)
        .selectExpr("id AS neighbour_id", "x", "y", "z", f"explode(sequence(-2, {SMALLEST})) AS level")
        .selectExpr("*", *cubes)
    )
    chord = "sqrt(pow(x - x0, 2) + pow(y - y0, 2) + pow(z - z0, 2))"
    metres = f"CAST(round(2 * {EARTH_RADIUS_METRES} * asin(least({chord} / 2, 1D))) AS BIGINT)"
    pairs = search.join(candidates, keys).where("node_id != neighbour_id").selectExpr(
        "node_id", "neighbour_id", f"{metres} AS metres")
    rank = F.row_number().over(Window.partitionBy("node_id").orderBy("metres", "neighbour_id"))
    return pairs.withColumn("place", rank).where(F.col("place") <= k).drop("place")


def compare_neighbours(nodes: DataFrame, headers: DataFrame, k: int = 3) -> DataFrame:
    """Each node's mean temperature per UTC day, and the mean of its neighbours' means that day.

    Packets without temperature or of unknown nodes are left out. Packets are reduced to one
    row per node and day before they meet any neighbour.
    """
    measured = packet_measures(headers).where("t IS NOT NULL AND ts IS NOT NULL")
    daily = measured.groupBy("node_id", F.to_date("ts").alias("day")).agg(
        (F.sum(exact_decimal(F.col("t"))).cast("double") / F.count("t")).alias("t_mean")).checkpoint(eager=True)
    others = daily.select(F.col("node_id").alias("neighbour_id"), "day", F.col("t_mean").alias("other_mean"))
    beside = nearest_nodes(nodes, k).join(others, "neighbour_id").groupBy("node_id", "day").agg(
        F.count(F.lit(1)).alias("neighbours"), F.avg("other_mean").alias("neighbour_mean"))
    names = nodes.select(F.col("id").alias("node_id"), "node_name")
    return daily.join(names, "node_id").join(beside, ["node_id", "day"], "left").select(
        "node_id", "node_name", "day", "t_mean", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
        "neighbour_mean")
