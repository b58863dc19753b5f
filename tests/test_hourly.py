"""Hourly averages over stored and newly ingested readings, batch and streaming."""

import json
from decimal import Decimal

import pytest

from airweave.plans import device_queries as dq
from compare import assert_same, rows
from replay import is_number, replay

MEASURES = ["signal_res", "heater_res", "volt", "g", "h", "p", "t", "rh", "th", "cfg", "co2", "iaq", "voc", "iac_comp"]
ATTR_KEYS = {"g": "G", "h": "H", "th": "TH", "cfg": "CFG", "co2": "CO2", "iaq": "IAQ", "voc": "VOC",
             "iac_comp": "IAC_comp"}


def _number(doc, key):
    value = doc.get(key) if isinstance(doc, dict) else None
    return float(value) if is_number(value) else None


def _packet_measures(attrs_doc, p, t, rh):
    out = {name: _number(attrs_doc, key) for name, key in ATTR_KEYS.items()}
    for name, key, column in (("p", "P", p), ("t", "T", t), ("rh", "RH", rh)):
        out[name] = column if column is not None else _number(attrs_doc, key)
    return out


def _parse(text):
    try:
        value = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def brute_force_hourly(spark, root):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    messages, nodes, sensors = read("device_messages"), read("node_registry"), read("sensor_versions")
    registry, packets, new_readings, _, _ = replay(messages, nodes, sensors)
    node_names = {n["id"]: n["node_name"] for n in nodes}
    node_label = {name: n["description"] for name, n in registry.nodes.items()}
    stored_version = {v.stored_id: v for v in registry.versions if v.stored_id is not None}
    detail = []
    headers = {h["id"]: h for h in read("packet_headers")}
    for r in read("packet_readings"):
        h = headers.get(r["packet_id"])
        version = stored_version.get(r["sensor_id"])
        name = node_names.get(h["node_id"]) if h else None
        if h and h["node_id"] in node_names:
            label = node_label.get(name) if name is not None else next(
                n["description"] for n in nodes if n["id"] == h["node_id"])
        else:
            name, label = None, None
        measures = (_packet_measures(_parse(h["attrs"]), h["p"], h["t"], h["rh"]) if h
                    else {m: None for m in [*ATTR_KEYS, "p", "t", "rh"]})
        detail.append((h["sensor_ts"] if h else None, name, label, version.slot if version else None,
                       version.description if version else None,
                       {"signal_res": r["r1"], "heater_res": r["r2"], "volt": r["volt"], **measures}))
    bodies = {p["seq"]: p["body"] for p in packets}
    for seq, name, ts, version, r1, r2, volt in new_readings:
        body = bodies[seq]
        attrs = {k: v for k, v in body.items() if k in ATTR_KEYS.values()}
        measures = _packet_measures(attrs, _number(body, "P"), _number(body, "T"), _number(body, "RH"))
        detail.append((ts, name, node_label.get(name), version.slot, version.description,
                       {"signal_res": r1, "heater_res": r2, "volt": volt, **measures}))
    groups = {}
    for ts, *labels, values in detail:
        hour = ts.replace(minute=0, second=0, microsecond=0) if ts else None
        groups.setdefault((hour, *labels), []).append(values)
    out = []
    for (hour, *labels), members in groups.items():
        row = {"ts": hour, "node_name": labels[0], "node_description": labels[1], "sensor_name": labels[2],
               "sensor_description": labels[3]}
        for m in MEASURES:
            values = [v[m] for v in members if v[m] is not None]
            row[m] = sum(values) / len(values) if values else None
        out.append(row)
    return out


@pytest.fixture(scope="module")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"


def test_messages_to_hourly_matches_brute_force(spark, tiny):
    assert_same(rows(dq.messages_to_hourly(spark, tiny).collect()), rows(brute_force_hourly(spark, tiny)))
