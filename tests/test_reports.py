"""Reports whose result is approximate or ordered, and the table rewrites, checked against plain Python."""

import math
from collections import defaultdict
from datetime import timezone

from airweave.plans import device_queries as dq
from airweave.plans import feed_queries as fq
from compare import norm
from replay import replay


def test_monthly_percentiles_lie_within_the_rank_bounds(spark, small):
    values = defaultdict(list)
    for r in fq.rename_pollutants(spark, small).collect():
        if r["value"] != -1:
            values[(r["station"], r["pollutant"], r["ts"].date().replace(day=1))].append(r["value"])
    report = {(r["station"], r["pollutant"], r["month"]): r for r in fq.monthly_station_percentiles(spark, small).collect()}
    assert set(report) == set(values)
    for key, got in report.items():
        ordered = sorted(values[key])
        n = len(ordered)
        assert got["n"] == n
        for q, column in ((0.5, "p50"), (0.95, "p95")):
            low = ordered[max(1, math.floor((q - 0.01) * n)) - 1]
            high = ordered[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert low <= got[column] <= high


def test_active_nodes_within_five_percent(spark, small):
    exact_nodes, exact_packets = defaultdict(set), defaultdict(int)
    import json
    for r in spark.read.parquet(f"{small}/device_messages.parquet").where("kind = 'packet'").collect():
        try:
            body = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            body = None
        if not isinstance(body, dict) or not isinstance(body.get("node_id"), str):
            continue
        ms = body.get("timestamp")
        if isinstance(ms, bool) or not isinstance(ms, (int, float)):
            continue
        from datetime import datetime
        day = datetime.fromtimestamp(math.floor(ms / 1000), tz=timezone.utc).date()
        exact_nodes[day].add(body["node_id"])
        exact_packets[day] += 1
    got = {r["day"]: r for r in dq.approx_active_nodes_daily(spark, small).collect()}
    assert set(got) == set(exact_nodes)
    for day, r in got.items():
        assert r["packets"] == exact_packets[day]
        assert abs(r["nodes"] - len(exact_nodes[day])) <= 0.05 * len(exact_nodes[day])


def test_places_follow_device_time(spark, small):
    rows = sorted(dq.order_by_time(spark, small).collect(), key=lambda r: r["place"])
    assert [r["place"] for r in rows] == list(range(1, len(rows) + 1))
    times = [r["sensor_ts"] for r in rows]
    present = [t for t in times if t is not None]
    assert present == sorted(present) and times[: len(present)] == present
    stored = spark.read.parquet(f"{small}/packet_headers.parquet")
    assert sorted(r["id"] for r in rows) == sorted(r["id"] for r in stored.select("id").collect())


def test_cascade_delete_counts(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet").collect()
    nodes, sensors, headers, readings = (read(n) for n in ("node_registry", "sensor_versions", "packet_headers",
                                                           "packet_readings"))
    gone_nodes = {n["id"] for n in nodes if n["node_name"] == "aqn-central"}
    gone_sensors = {s["id"] for s in sensors if s["node_id"] in gone_nodes}
    gone_packets = {h["id"] for h in headers if h["node_id"] in gone_nodes}
    after = {
        "node_registry": sum(n["id"] not in gone_nodes for n in nodes),
        "sensor_versions": sum(s["node_id"] not in gone_nodes for s in sensors),
        "packet_headers": sum(h["node_id"] not in gone_nodes for h in headers),
        "packet_readings": sum(r["packet_id"] not in gone_packets and r["sensor_id"] not in gone_sensors
                               for r in readings),
    }
    before = {"node_registry": len(nodes), "sensor_versions": len(sensors), "packet_headers": len(headers),
              "packet_readings": len(readings)}
    got = {r["table_name"]: (r["rows_before"], r["rows_after"], r["deleted"])
           for r in dq.cascade_delete_nodes(spark, small).collect()}
    assert got == {t: (before[t], after[t], before[t] - after[t]) for t in before}


def test_append_packets_adds_each_accepted_seq_once(spark, small):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{small}/{name}.parquet").collect()]
    _, packets, *_ = replay(read("device_messages"), read("node_registry"), read("sensor_versions"))
    stored = {h["id"] for h in read("packet_headers")}
    got = dq.append_packets(spark, small).collect()
    assert sorted(r["id"] for r in got) == sorted(stored | {p["seq"] for p in packets})
    new = {r["id"]: r for r in got if r["id"] not in stored}
    for p in packets:
        assert norm(new[p["seq"]]["sensor_ts"]) == p["sensor_ts"]


def test_exceedance_days_with_custom_limits(spark):
    from datetime import date

    from airweave.operators import feeds as FD

    # Made-up daily means: a day exactly at the limit, an all-missing day,
    # a pollutant without a limit and two years of one station.
    daily = spark.createDataFrame(
        [("A", "PM10", date(2023, 1, 1), 50.0, 24, 0), ("A", "PM10", date(2023, 1, 2), 50.5, 20, 4),
         ("A", "PM10", date(2023, 1, 3), None, 0, 24), ("A", "PM10", date(2023, 1, 4), 80.0, 1, 23),
         ("A", "PM10", date(2024, 6, 1), 10.0, 24, 0), ("A", "O3", date(2023, 1, 1), 500.0, 24, 0),
         ("B", "NO2", date(2023, 3, 1), None, 0, 24)],
        "station string, pollutant string, day date, mean_value double, hours bigint, missing bigint")
    got = {(r["station"], r["pollutant"], r["year"]): r.asDict()
           for r in FD.exceedance_days(daily, {"PM10": 50.0, "NO2": 25.0}).collect()}
    assert set(got) == {("A", "PM10", 2023), ("A", "PM10", 2024), ("B", "NO2", 2023)}
    assert got[("A", "PM10", 2023)] == {"station": "A", "pollutant": "PM10", "year": 2023, "limit_value": 50.0,
                                        "days": 3, "exceedance_days": 2, "max_mean_value": 80.0,
                                        "first_exceedance": date(2023, 1, 2)}
    assert (got[("A", "PM10", 2024)]["exceedance_days"], got[("A", "PM10", 2024)]["first_exceedance"]) == (0, None)
    assert (got[("B", "NO2", 2023)]["days"], got[("B", "NO2", 2023)]["max_mean_value"]) == (0, None)


def test_daily_uptime_counts_slots_once(spark):
    from datetime import date, datetime

    from airweave.operators import packets as P

    # Made-up delivery log: a replayed seq, two packets in one 10 s slot, a
    # resend under a new seq, a packet rounding into the next day, and bodies
    # without a node name or a time.
    at = datetime(2024, 1, 1)
    ms = 1704067200000  # 2024-01-01T00:00:00Z
    log = [(1, "n1", ms), (1, "n1", ms), (2, "n1", ms + 4000), (3, "n1", ms + 10000), (4, "n1", ms + 10000),
           (5, "n1", ms + 86399600), (6, "n2", ms + 20000)]
    rows = [(seq, at, "packet", f'{{"node_id": "{node}", "timestamp": {t}}}') for seq, node, t in log]
    rows += [(7, at, "packet", '{"timestamp": 1}'), (8, at, "packet", '{"node_id": "n1"}'), (9, at, "packet", "[1]")]
    messages = spark.createDataFrame(rows, "seq bigint, received_at timestamp, kind string, body string")
    got = {(r["node_name"], r["day"]): (r["packets"], r["filled_slots"], r["expected_slots"], r["uptime"])
           for r in P.daily_uptime(messages).collect()}
    assert got == {("n1", date(2024, 1, 1)): (4, 2, 8640, 2 / 8640), ("n1", date(2024, 1, 2)): (1, 1, 8640, 1 / 8640),
                   ("n2", date(2024, 1, 1)): (1, 1, 8640, 1 / 8640)}
