"""What the packet and hourly queries read, parse and shuffle, on a few made-up messages."""

import json
from datetime import datetime

import pytest

from airweave.functions.joins import without_keys
from airweave.operators import packets as P
from airweave.operators import registry as R
from airweave.plans import device_queries as dq
from airweave.plans.warehouse import Warehouse
from airweave.schemas import DEVICE_MESSAGES, INPUT_SCHEMAS


def optimized(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def log(spark, tmp_path):
    # Made-up messages: a registration, a packet before it and two after, one of them delivered twice.
    node = {"node_id": "n", "description": "d", "lat": 46.0, "lon": 11.0, "S1_ID": "label", "attrs": {}}
    rows = [(5, datetime(2024, 3, 1), "register", json.dumps(node))]
    for seq, r2 in ((1, 7), (8, 2.5), (9, 3_000_000_000), (9, 3_000_000_000)):
        body = {"node_id": "n", "timestamp": 1_709_280_000_000 + seq, "P": 1.0, "T": 2.0, "RH": 3.0,
                "S1_R1": 1.5, "S1_R2": r2, "S1_Voltage": 0.5}
        rows.append((seq, datetime(2024, 3, 1), "packet", json.dumps(body)))
    spark.createDataFrame(rows, DEVICE_MESSAGES).write.parquet(f"{tmp_path}/device_messages.parquet")
    for name in dq.STORED + ("observation_responses", "datastreams"):
        spark.createDataFrame([], INPUT_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_readings_are_parsed_once(spark, log):
    readings = dq.unpivot_readings(spark, log)
    assert sorted((r["seq"], r["r2"]) for r in readings.collect()) == [(8, 3), (9, 3_000_000_000)]
    assert "parseJson" not in optimized(readings)


def test_early_packets_are_parsed_before_they_are_filtered(spark, log):
    t = dq._tables(spark, log, "device_messages", "node_registry", "sensor_versions")
    nodes, versions, _, _ = dq._registry_after(t, t["device_messages"])
    early = P.recover_table(t["device_messages"], nodes, versions)
    assert [r["seq"] for r in early.collect()] == [1]
    assert not [line for line in optimized(early).splitlines() if "Filter" in line and "parseJson" in line]


def test_rows_for_a_new_table_are_not_compared(spark, tmp_path):
    stored = Warehouse(f"{tmp_path}/none").read(spark, "packet_data")
    rows = spark.range(3).selectExpr("id AS packet_id")
    new = without_keys(rows, stored, ["packet_id"])
    assert new.count() == 3
    assert "Join" not in optimized(new)


def test_hourly_measures_are_shuffled_without_labels(spark, log):
    hourly = dq.messages_to_hourly(spark, log)
    assert [(r["node_name"], r["sensor_description"], r["signal_res"]) for r in hourly.collect()] == [("n", "label", 1.5)]
    grouped = [line for line in optimized(hourly).splitlines() if "Aggregate [" in line]
    assert len(grouped) == 1 and "node_name" not in grouped[0].split("]")[0]


def test_hours_for_calibration_are_not_sorted(spark, log):
    assert "Sort [" in optimized(dq.messages_to_hourly(spark, log))
    assert "Sort [" not in optimized(dq.messages_to_hourly(spark, log, ordered=False))


def test_hours_for_calibration_are_stored_in_columns(spark, log):
    pairs = dq.calibration_pairs(spark, log)
    assert pairs.count() == 0
    assert "LogicalRDD" not in pairs._jdf.queryExecution().analyzed().toString()
