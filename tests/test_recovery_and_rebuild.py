"""Packets that came before their node's registration, and tables rebuilt from raw inputs.

All messages here are made up for the tests.
"""

import pytest
from airweave.plans import device_queries as DQ
from airweave.plans import maintenance as MT
from airweave.plans.warehouse import Warehouse
from airweave.session import work_dir
from test_edge_cases import messages, packet

MS = 1_709_290_800_500  # 2024-03-01 11:00:00.5 UTC
SLOTS = {"S1_ID": "new-a", "S2_ID": "new-b"}


def test_recovered_packets_were_rejected_before(spark, small):
    recovered = DQ.recover_early_packets(spark, small)
    assert recovered.columns == ["seq", "node_name", "registered_seq", "sensor_ts", "slot", "sensor_description", "r1",
                                 "r2", "volt"]
    assert recovered.count() == recovered.select("seq", "slot").distinct().count() > 0
    assert recovered.where("seq >= registered_seq").isEmpty()
    assert recovered.join(DQ.ingest_packets(spark, small), "seq").isEmpty()


def test_rebuilt_tables_hold_nothing_old(spark, small):
    t = DQ._tables(spark, small, "device_messages", *DQ.STORED, "bulletin_rows", "observation_responses", "datastreams")
    warehouse = Warehouse(work_dir(spark, "rebuild"))
    MT.fill_tables(spark, warehouse, t)
    old = {(r["table_name"], r["day"]): r["row_count"] for r in MT.daily_counts(spark, warehouse).collect()}
    assert old["node", None] == t["node_registry"].count() and old["sensor", None] == t["sensor_versions"].count()
    assert sum(n for (table, _), n in old.items() if table == "packet_data") == t["packet_readings"].count()
    MT.rebuild_job(spark, warehouse, t)
    new = {(r["table_name"], r["day"]): r["row_count"] for r in MT.daily_counts(spark, warehouse).collect()}
    accepted = DQ.ingest_packets(spark, small)
    want = {("packet_data", r["day"]): r["count"] for r in accepted.selectExpr("to_date(sensor_ts) AS day").groupBy("day").count().collect()}
    assert {key: n for key, n in new.items() if key[0] == "packet_data"} == want
    assert sum(n for (table, _), n in new.items() if table == "observation") < sum(
        n for (table, _), n in old.items() if table == "observation")
    old_ids = t["packet_headers"].selectExpr("id")
    assert warehouse.read(spark, "packet").join(old_ids, "id").isEmpty()
