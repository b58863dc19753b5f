"""Properties of the conflict policies and the registry: idempotence and independence of batch splits."""

import json
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from airweave.operators import feeds as FD
from airweave.operators import registry as R
from airweave.plans import maintenance as MT
from airweave.schemas import DEVICE_MESSAGES, NODE_REGISTRY, SENSOR_VERSIONS

TABLE = ("station string, pollutant string, ts timestamp, value bigint, origin string, fetch_seq bigint, "
         "pos bigint")
LINES = "fetch_seq bigint, pos bigint, station string, pollutant string, ts timestamp, value bigint"
BASE = datetime(2024, 1, 1)

# Deliveries of a few keys with repeated keys and values (made up for the test).
deliveries = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(-1, 9)), min_size=1, max_size=12)


def _lines(spark, rows):
    data = [(i // 3, i % 3 + 1, f"s{station}", "NO2", BASE + timedelta(hours=hour), value)
            for i, (station, hour, value) in enumerate(rows)]
    return spark.createDataFrame(data, LINES)


def _apply_in_batches(spark, frame, cut, merge, whole_table=False):
    """Apply ``merge`` batch by batch; a merge that returns touched months replaces only those months."""
    table = spark.createDataFrame([], TABLE)
    for part in (frame.where(f"fetch_seq < {cut}"), frame.where(f"fetch_seq >= {cut}")):
        result = merge(table, part)
        if not whole_table:
            kept = FD.with_month(table).join(result.select("month").distinct(), "month", "left_anti")
            result = kept.unionByName(result.select(*kept.columns))
        table = spark.createDataFrame(result.drop("month").collect(), TABLE)
    return sorted((r["station"], r["ts"], r["value"]) for r in table.collect())


@settings(max_examples=5, deadline=None)
@given(rows=deliveries, cut=st.integers(0, 4))
def test_first_write_wins_is_split_independent_and_idempotent(spark, rows, cut):
    frame = _lines(spark, rows)

    def insert(table, part):
        return table.unionByName(FD.insert_new(table, part, "bulletin").drop("month"))

    whole = sorted((r["station"], r["ts"], r["value"]) for r in FD.first_write_wins(frame).collect())
    assert _apply_in_batches(spark, frame, cut, insert, whole_table=True) == whole
    twice = _apply_in_batches(spark, frame.unionByName(frame), cut, insert, whole_table=True)
    assert twice == whole


@settings(max_examples=5, deadline=None)
@given(rows=deliveries, cut=st.integers(0, 4))
def test_poll_merge_is_split_independent(spark, rows, cut):
    frame = _lines(spark, rows)
    whole = sorted((r["station"], r["ts"], r["value"]) for r in FD.first_write_wins(frame).collect())
    assert _apply_in_batches(spark, frame, cut, FD.merge_polls) == whole


@settings(max_examples=5, deadline=None)
@given(rows=deliveries, cut=st.integers(0, 4))
def test_last_write_wins_is_split_independent(spark, rows, cut):
    frame = _lines(spark, rows)
    whole = sorted((r["station"], r["ts"], r["value"]) for r in FD.last_write_wins(frame).collect())
    assert _apply_in_batches(spark, frame, cut, lambda t, p: FD.upsert(t, p, "observation_backfill")) == whole


# Control messages for two nodes: registrations and replacements of three slots (made up for the test).
controls = st.lists(st.tuples(st.sampled_from(["register", "replace"]), st.integers(0, 1), st.integers(1, 3),
                              st.sampled_from(["a", "b", "c"])), min_size=1, max_size=10)


def _messages(spark, rows):
    data = []
    for seq, (kind, node, slot, label) in enumerate(rows, start=1):
        body = {"node_id": f"n{node}", f"S{slot}_ID": label, "attrs": {"k": seq}}
        if kind == "register":
            body.update({"description": f"site {node}", "lat": 46.0, "lon": 11.0})
        data.append((seq, BASE + timedelta(minutes=seq), kind, json.dumps(body)))
    return spark.createDataFrame(data, DEVICE_MESSAGES)


def _history(versions):
    return sorted((r["node_name"], r["slot"], r["valid_from_seq"], r["valid_to_seq"], r["description"], r["active"],
                   r["attrs"]) for r in versions.collect())


@settings(max_examples=12, deadline=None)
@given(rows=controls, cut=st.integers(1, 10))
def test_registry_batches_end_where_one_pass_ends(spark, rows, cut):
    messages = _messages(spark, rows)
    nodes0 = R.initial_nodes(spark.createDataFrame([], NODE_REGISTRY))
    versions0 = R.initial_versions(spark.createDataFrame([], SENSOR_VERSIONS), spark.createDataFrame([], NODE_REGISTRY))
    _, whole, _, _ = R.apply_batch(nodes0, versions0, messages)
    nodes, versions = nodes0, versions0
    for part in (messages.where(f"seq < {cut}"), messages.where(f"seq >= {cut}"), messages.where(f"seq < {cut}")):
        nodes, versions, _, _ = R.apply_batch(nodes, versions, part)
        nodes, versions = nodes.checkpoint(eager=True), versions.checkpoint(eager=True)
    assert _history(versions) == _history(whole)
    fitted = [r for r in versions.collect() if r["active"]]
    assert len(fitted) == len({(r["node_name"], r["slot"]) for r in fitted})


def test_rekey_cascades_to_children(spark):
    tables = {
        "node_registry": spark.createDataFrame([(1, "n1", None, True, None, None, "{}")], NODE_REGISTRY),
        "sensor_versions": spark.createDataFrame([(10, 1, "S1_ID", "a", True, "{}")], SENSOR_VERSIONS),
        "packet_headers": spark.createDataFrame([(100, 1, BASE, BASE, "{}", None, None, None)],
                                                "id bigint, node_id bigint, insert_ts timestamp, sensor_ts timestamp, "
                                                "attrs string, p double, t double, rh double"),
        "packet_readings": spark.createDataFrame([(1000, 100, 10, 1.0, 1, 1.0), (1001, 100, 11, 1.0, 1, 1.0)],
                                                 "id bigint, packet_id bigint, sensor_id bigint, r1 double, "
                                                 "r2 bigint, volt double"),
    }
    mapping = lambda pairs: spark.createDataFrame(pairs, "old_id bigint, new_id bigint")
    out = MT.cascade_rekey(tables, node_ids=mapping([(1, 7)]), sensor_ids=mapping([(10, 70)]),
                           packet_ids=mapping([(100, 700)]))
    assert [r["id"] for r in out["node_registry"].collect()] == [7]
    assert [(r["id"], r["node_id"]) for r in out["sensor_versions"].collect()] == [(70, 7)]
    assert [(r["id"], r["node_id"]) for r in out["packet_headers"].collect()] == [(700, 7)]
    assert sorted((r["packet_id"], r["sensor_id"]) for r in out["packet_readings"].collect()) == [(700, 11), (700, 70)]
