"""Registry and packet-ingest queries agree with a message-by-message replay of the log."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from airweave.plans import device_queries as dq
from airweave.schemas import DEVICE_MESSAGES, INPUT_SCHEMAS
from compare import assert_same, rows
from replay import replay

FOLDERS = ["small", "odd"]


def _inputs(spark, root):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    return read("device_messages"), read("node_registry"), read("sensor_versions")


@pytest.fixture(scope="module")
def logs(spark, request):
    cache = {}

    def get(folder, kinds=("register", "replace"), until=None):
        key = (folder, kinds, until)
        if key not in cache:
            root = request.getfixturevalue(folder)
            messages, nodes, sensors = _inputs(spark, root)
            if until is not None:
                messages = [m for m in messages if m["received_at"] <= until.replace(tzinfo=None)]
            cache[key] = (root, replay(messages, nodes, sensors, kinds), nodes)
        return cache[key]
    return get


def _versions(registry, with_end=True):
    out = []
    for v in registry.versions:
        row = {"node_name": v.node_name, "slot": v.slot, "stored_id": v.stored_id, "valid_from_seq": v.valid_from_seq}
        if with_end:
            row["valid_to_seq"] = v.valid_to_seq
        row.update({"description": v.description, "active": v.active, "attrs": json.dumps(v.attrs)})
        out.append(row)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_apply_registry(spark, logs, folder):
    root, (registry, *_), _ = logs(folder)
    assert_same(rows(dq.apply_registry(spark, root).collect(), ["attrs"]), rows(_versions(registry), ["attrs"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_replay_ends_where_one_pass_ends(spark, logs, folder):
    root, (registry, *_), _ = logs(folder)
    assert_same(rows(dq.registry_batch_replay(spark, root).collect(), ["attrs"]),
                rows(_versions(registry), ["attrs"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_replace_sensors(spark, logs, folder):
    root, (registry, *_), _ = logs(folder, ("replace",))
    assert_same(rows(dq.replace_sensors(spark, root).collect(), ["attrs"]), rows(_versions(registry), ["attrs"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_sensors(spark, logs, folder):
    root, (registry, *_), _ = logs(folder, ("register",))
    assert_same(rows(dq.upsert_sensors(spark, root).collect(), ["attrs"]),
                rows(_versions(registry, with_end=False), ["attrs"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_nodes(spark, logs, folder):
    root, (registry, *_), node_rows = logs(folder, ("register",))
    want = [{"node_name": name, "stored_id": n["stored_id"], "description": n["description"], "active": n["active"],
             "lat": n["lat"], "lon": n["lon"], "attrs": n["attrs"], "first_seq": n["first_seq"],
             "last_seq": n["last_seq"]} for name, n in registry.nodes.items()]
    want += [{"node_name": None, "stored_id": r["id"], "description": r["description"], "active": r["active"],
              "lat": r["lat"], "lon": r["lon"], "attrs": r["attrs"], "first_seq": None, "last_seq": None}
             for r in node_rows if r["node_name"] is None]
    assert_same(rows(dq.upsert_nodes(spark, root).collect(), ["attrs"]), rows(want, ["attrs"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_packets(spark, logs, folder):
    root, (_, _, readings, _, _), _ = logs(folder)
    want = [{"seq": seq, "node_name": name, "sensor_ts": ts, "slot": v.slot, "sensor_description": v.description,
             "r1": r1, "r2": r2, "volt": volt} for seq, name, ts, v, r1, r2, volt in readings]
    assert_same(rows(dq.ingest_packets(spark, root).collect()), rows(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bind_active_sensors(spark, logs, folder):
    root, (_, _, _, _, bound), _ = logs(folder)
    want = [dict(zip(["seq", "node_name", "slot", "stored_id", "valid_from_seq"], b)) for b in bound]
    assert_same(rows(dq.bind_active_sensors(spark, root).collect()), rows(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_summary(spark, logs, folder):
    root, (_, _, _, rejects, _), _ = logs(folder)
    counts = {}
    for kind, reason in rejects.values():
        counts[(kind, reason)] = counts.get((kind, reason), 0) + 1
    want = [{"kind": k, "reason": r, "messages": n} for (k, r), n in counts.items()]
    assert_same(rows(dq.ingest_reject_summary(spark, root).collect()), rows(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_packets(spark, logs, folder):
    root, (_, packets, *_), _ = logs(folder)
    want = []
    for p in packets:
        received = p["received_at"].astimezone(timezone.utc).replace(tzinfo=None)
        lag = (received - p["sensor_ts"]).total_seconds()
        if lag > 3600:
            want.append({"seq": p["seq"], "node_name": p["node_name"], "sensor_ts": p["sensor_ts"],
                         "received_at": received, "lag_seconds": lag})
    assert_same(rows(dq.late_packets(spark, root).collect()), rows(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_node_packet_gaps(spark, logs, folder):
    root, (_, packets, *_), _ = logs(folder)
    times = {}
    for p in packets:
        times.setdefault(p["node_name"], set()).add(p["sensor_ts"])
    want = []
    for name, ts in times.items():
        ordered = sorted(ts)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).total_seconds() > 600:
                want.append({"node_name": name, "gap_start": a, "gap_end": b, "gap_seconds": int((b - a).total_seconds())})
    assert_same(rows(dq.node_packet_gaps(spark, root).collect()), rows(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_swap_log(spark, logs, folder):
    root, (registry, *_), _ = logs(folder)
    messages, _, _ = _inputs(spark, root)
    received = {m["seq"]: m["received_at"] for m in messages}
    want = [{"seq": seq, "received_at": received[seq], "node_name": name, "slot": slot, "old_description": old,
             "new_description": new, "same_label": old is not None and old == new}
            for seq, name, slot, old, new in registry.swaps]
    assert_same(rows(dq.sensor_swap_log(spark, root).collect()), rows(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_history_as_of(spark, logs, folder):
    as_of = datetime(2024, 3, 24, tzinfo=timezone.utc)
    root, (registry, *_), _ = logs(folder, until=as_of)
    want = [{"node_name": v.node_name, "slot": v.slot, "description": v.description, "stored_id": v.stored_id,
             "valid_from_seq": v.valid_from_seq} for v in registry.versions if v.active and v.node_name is not None]
    assert_same(rows(dq.sensor_history_as_of(spark, root).collect()), rows(want))


def test_batch_replay_plans_each_day_from_the_size_of_the_state(spark, tmp_path):
    # Made-up registrations of one node on six days.
    days = [(day, datetime(2024, 3, day), "register", json.dumps(
        {"node_id": "n", "description": "d", "lat": 46.0, "lon": 11.0, "S1_ID": f"label {day}", "attrs": {}}))
        for day in range(1, 7)]
    spark.createDataFrame(days, DEVICE_MESSAGES).write.parquet(f"{tmp_path}/device_messages.parquet")
    for name in ("node_registry", "sensor_versions"):
        spark.createDataFrame([], INPUT_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    versions = dq.registry_batch_replay(spark, str(tmp_path))
    assert [v["description"] for v in versions.collect()] == ["label 6"]
    assert int(str(versions._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000
