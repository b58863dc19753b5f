"""Every input row is either in a query's result or in quarantine with a reason; ids and plans of the packet path."""

import re

import pytest
from pyspark.sql import functions as F
from airweave.plans import device_queries as DQ
from airweave.plans import feed_queries as FQ
from airweave.plans.warehouse import Warehouse
from airweave.session import work_dir
from airweave.sources import observations as O
from airweave.sources.tables import scan_table, table_path


def seqs(frame):
    return {row[0] for row in frame.select("seq").distinct().collect()}


def quarantined(spark, warehouse, source):
    rows = warehouse.read(spark, "quarantine").where(F.col("source") == source).collect()
    assert all(row["reason"] for row in rows)
    return [row["record_key"] for row in rows]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("query", [DQ.parse_packets, DQ.extract_packet_headers, DQ.parse_control_messages])
def test_messages_are_accepted_or_rejected(spark, request, folder, query):
    root, warehouse = request.getfixturevalue(folder), Warehouse(work_dir(spark, "test"))
    accepted = seqs(query(spark, root, warehouse))
    source, kinds = ("control", ["register", "replace"]) if query is DQ.parse_control_messages else ("packet", ["packet"])
    rejected = {int(key) for key in quarantined(spark, warehouse, source)}
    assert not accepted & rejected
    assert rejected or source == "control"
    assert accepted | rejected == seqs(scan_table(spark, root, "device_messages").where(F.col("kind").isin(kinds)))


def test_packets_of_unknown_nodes_and_without_slot_values_are_reported(spark, small):
    warehouse = Warehouse(work_dir(spark, "test"))
    resolved = DQ.resolve_nodes(spark, small, warehouse)
    assert {int(key) for key in quarantined(spark, warehouse, "packet")} == seqs(resolved.where("NOT known"))
    warehouse = Warehouse(work_dir(spark, "test"))
    read = seqs(DQ.unpivot_readings(spark, small, warehouse))
    rejected = {int(key) for key in quarantined(spark, warehouse, "packet")}
    assert rejected and not read & rejected and read | rejected >= seqs(DQ.bind_active_sensors(spark, small))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_feed_rows_are_accepted_or_rejected(spark, request, folder):
    root, warehouse = request.getfixturevalue(folder), Warehouse(work_dir(spark, "test"))
    lines = FQ.normalize_bulletin(spark, root, warehouse).select("fetch_seq", "pos").distinct().count()
    every = scan_table(spark, root, "bulletin_rows").where("pos >= 1").select("fetch_seq", "pos").distinct().count()
    assert lines + len(quarantined(spark, warehouse, "bulletin")) == every
    pairs = FQ.label_datastreams(spark, root, warehouse).count()
    assert pairs + len(quarantined(spark, warehouse, "observation")) == O.flatten_pairs(
        scan_table(spark, root, "observation_responses")).count()


def test_ids_are_unique_and_lasting(spark, small, monkeypatch):
    def ids(messages=None):
        if messages is not None:
            tables = DQ._tables
            monkeypatch.setattr(DQ, "_tables", lambda *args: tables(*args) | {"device_messages": messages})
        rows = DQ.assign_keys(spark, small).where("natural_key IS NOT NULL").collect()
        return {(row["entity"], row["natural_key"]): row["id"] for row in rows}

    whole = ids()
    assert len({(entity, key) for (entity, _), key in whole.items()}) == len(whole)
    assert ids() == whole
    log = scan_table(spark, small, "device_messages")
    earlier = ids(log.where(F.col("received_at") < "2024-03-20"))
    assert 0 < len(earlier) < len(whole) and earlier.items() <= whole.items()


def test_tables_are_found_as_file_or_folder(spark, tmp_path):
    root = f"file://{tmp_path}"
    spark.range(3).write.parquet(f"{root}/one.parquet")
    spark.range(4).write.parquet(f"{root}/two")
    assert table_path(spark, root, "one").endswith("/one.parquet") and table_path(spark, str(tmp_path), "two").endswith("/two")
    assert [scan_table(spark, root, name).count() for name in ("one", "two")] == [3, 4]
