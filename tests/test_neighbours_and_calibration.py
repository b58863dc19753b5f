"""Nearest nodes against all distances, and calibration lines against numpy. All rows are made up."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from airweave.operators import neighbours as N

PLACES = "id BIGINT, node_name STRING, lat DECIMAL(6,4), lon DECIMAL(7,4)"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(float(v)) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * N.EARTH_RADIUS_METRES * math.asin(math.sqrt(h)))


def places(spread):
    rng = random.Random(spread)
    spots = [(46 + rng.gauss(0, spread), 11 + rng.gauss(0, spread)) for _ in range(120)]
    # Both sides of the date line, a pole, one crowded place and one far away.
    spots += [(10.0, 179.9999), (10.0, -179.9999), (10.0001, 180.0), (90.0, 0.0), (89.9, 170.0), (-45.0, -60.0)]
    spots += [(46.0, 11.0)] * 9
    return [(i, f"n{i}", Decimal(f"{lat:.4f}"), Decimal(f"{lon:.4f}")) for i, (lat, lon) in enumerate(spots, 1)]


@pytest.mark.parametrize(("spread", "k"), [(0.001, 3), (0.2, 1), (5, 3)])
def test_nearest_nodes_equal_all_distances(spark, spread, k):
    rows = places(spread)
    got = sorted(tuple(r) for r in N.nearest_nodes(spark.createDataFrame(rows, PLACES), k).collect())
    want = sorted((a[0], other, far) for a in rows
                  for far, other in sorted((metres(a[2:], b[2:]), b[0]) for b in rows if b[0] != a[0])[:k])
    assert got == want


def test_few_nodes_are_all_neighbours(spark):
    rows = [(1, "a", Decimal("0.0"), Decimal("0.0")), (2, "b", Decimal("0.0"), Decimal("180.0")), (3, "c", None, None)]
    found = N.nearest_nodes(spark.createDataFrame(rows, PLACES), 3).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 20015087), (2, 1, 20015087)]


def test_daily_temperature_beside_neighbours(spark):
    nodes = spark.createDataFrame([(i, f"n{i}", Decimal("46.0"), Decimal(f"{11 + i / 100:.4f}")) for i in range(1, 5)], PLACES)
    day = datetime(2024, 3, 1)
    rows = [(1, 1, day, None, 10.0), (2, 1, day, '{"T": 20}', None), (3, 2, day, "{}", 30.0), (4, 3, day, "{}", None),
            (5, 9, day, "{}", 5.0), (6, 3, day + timedelta(days=1), "{}", 7.0)]
    headers = spark.createDataFrame([(i, node, ts, attrs, None, t, None) for i, node, ts, attrs, t in rows],
                                    "id BIGINT, node_id BIGINT, sensor_ts TIMESTAMP, attrs STRING, p DOUBLE, t DOUBLE, rh DOUBLE")
    found = sorted(tuple(r) for r in N.compare_neighbours(nodes, headers, 2).collect())
    assert found == [(1, "n1", day.date(), 15.0, 1, 30.0), (2, "n2", day.date(), 30.0, 1, 15.0),
                     (3, "n3", (day + timedelta(days=1)).date(), 7.0, 0, None)]


HOURLY = ("ts TIMESTAMP, node_name STRING, node_description STRING, sensor_name STRING, sensor_description STRING, "
          "signal_res DOUBLE, heater_res DOUBLE, volt DOUBLE, t DOUBLE, rh DOUBLE")
H0 = datetime(2024, 3, 24, 20)
