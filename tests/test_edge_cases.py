"""Hand-built rows for each rule the jobs must get exactly right.

All rows here are made up for the tests.
"""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airweave.operators import feeds as FD
from airweave.operators import packets as P
from airweave.operators import registry as R
from airweave.plans import feed_jobs as FJ
from airweave.plans.warehouse import create_tables
from airweave.schemas import (BULLETIN_ROWS, DEVICE_MESSAGES, NODE_REGISTRY, OBSERVATION_RESPONSES,
                              SENSOR_VERSIONS)
from airweave.sources import bulletins as B
from airweave.sources import observations as O
from airweave.sources import planning as PL

T0 = datetime(2024, 3, 1, 12, 0, 0)


def messages(spark, rows):
    return spark.createDataFrame([(seq, T0, kind, json.dumps(body) if isinstance(body, dict) else body)
                                  for seq, kind, body in rows], DEVICE_MESSAGES)


def empty_registry(spark):
    return spark.createDataFrame([], NODE_REGISTRY), spark.createDataFrame([], SENSOR_VERSIONS)


def registry_after(spark, rows):
    nodes, sensors = empty_registry(spark)
    return R.apply_batch(R.initial_nodes(nodes), R.initial_versions(sensors, nodes), messages(spark, rows))


def register(name, slots, lat=46.0, lon=11.0, attrs=None):
    return {"node_id": name, "description": f"site {name}", "lat": lat, "lon": lon, **slots, "attrs": attrs or {}}


def packet(name, ms, slots=(1,), **extra):
    body = {"node_id": name, "timestamp": ms, "P": 988, "T": 20.5, "RH": 40.0}
    for k in slots:
        body.update({f"S{k}_R1": 500.0, f"S{k}_R2": 128000000, f"S{k}_Voltage": 3.91})
    body.update(extra)
    return body


def test_device_time_rounds_half_up_to_the_second(spark):
    nodes, sensors = registry_after(spark, [(1, "register", register("n1", {}))])[:2]
    rows = [(2, "packet", packet("n1", 1659106799500, slots=())), (3, "packet", packet("n1", 1688654597717, slots=()))]
    headers, _, _ = P.ingest(messages(spark, rows), nodes, sensors)
    got = {r["id"]: r["sensor_ts"] for r in headers.collect()}
    assert got == {2: datetime(2022, 7, 29, 15, 0, 0), 3: datetime(2023, 7, 6, 14, 43, 18)}


def test_residual_attrs_drop_slot_like_and_header_keys(spark):
    nodes, sensors = registry_after(spark, [(1, "register", register("n1", {}))])[:2]
    body = packet("n1", 1000, slots=(), Status="ok", X_R1=1, battery=87, G=3.5)
    headers, _, _ = P.ingest(messages(spark, [(2, "packet", body)]), nodes, sensors)
    assert json.loads(headers.first()["attrs"]) == {"battery": 87, "G": 3.5}


def test_slot_numbers_beyond_nine_and_bad_slot_keys(spark):
    rows = [(1, "register", register("n1", {"S10_ID": "wide"})), (2, "register", register("n2", {"Sx_ID": "odd"}))]
    nodes, versions, rejects, _ = registry_after(spark, rows)
    assert [(r["node_name"], r["slot"]) for r in versions.collect()] == [("n1", "S10_ID")]
    assert [(r["seq"], r["reason"]) for r in rejects.collect()] == [(2, "bad slot key")]
    ok, _, _ = P.ingest(messages(spark, [(3, "packet", packet("n1", 1000, slots=(10,)))]), nodes, versions)
    assert ok.count() == 1


def test_coordinates_round_before_the_range_check(spark):
    rows = [(1, "register", register("a", {}, lat=90.00004)), (2, "register", register("b", {}, lat=90.00005))]
    nodes, _, rejects, _ = registry_after(spark, rows)
    assert {r["node_name"]: float(r["lat"]) for r in nodes.collect()} == {"a": 90.0}
    assert [(r["seq"], r["reason"]) for r in rejects.collect()] == [(2, "bad coordinates")]


def test_two_replacements_in_one_batch_give_three_versions(spark):
    rows = [(1, "register", register("n1", {"S1_ID": "first"})),
            (5, "replace", {"node_id": "n1", "S1_ID": "second", "attrs": {}}),
            (9, "replace", {"node_id": "n1", "S1_ID": "third", "attrs": {"active since": "supplied"}})]
    _, versions, _, _ = registry_after(spark, rows)
    got = sorted((r["valid_from_seq"], r["valid_to_seq"], r["description"], r["active"]) for r in versions.collect())
    assert got == [(1, 5, "first", False), (5, 9, "second", False), (9, None, "third", True)]
    last = [r for r in versions.collect() if r["active"]][0]
    assert json.loads(last["attrs"]) == {"active since": "2024-03-01 12:00:00"}


def test_registration_after_replacement_relabels_in_place(spark):
    rows = [(1, "register", register("n1", {"S1_ID": "first"})),
            (5, "replace", {"node_id": "n1", "S1_ID": "second", "attrs": {}}),
            (9, "register", register("n1", {"S1_ID": "relabelled"}, attrs={"k": 1}))]
    _, versions, _, _ = registry_after(spark, rows)
    got = sorted((r["valid_from_seq"], r["description"], r["active"], r["attrs"]) for r in versions.collect())
    assert got == [(1, "first", False, "{}"), (5, "relabelled", True, '{"k":1}')]


def test_packets_bind_by_arrival_not_device_time(spark):
    rows = [(1, "register", register("n1", {"S1_ID": "old"})),
            (5, "replace", {"node_id": "n1", "S1_ID": "new", "attrs": {}}),
            (3, "packet", packet("n1", 2000)), (7, "packet", packet("n1", 1000))]
    nodes, versions, _, _ = registry_after(spark, rows)
    _, readings, _ = P.ingest(messages(spark, rows), nodes, versions)
    assert sorted((r["packet_id"], r["sensor_description"]) for r in readings.collect()) == [(3, "old"), (7, "new")]


def test_packet_missing_a_fitted_slot_value_is_rejected_whole(spark):
    rows = [(1, "register", register("n1", {"S1_ID": "a", "S3_ID": "c"}))]
    nodes, versions, _, _ = registry_after(spark, rows)
    body = packet("n1", 1000, slots=(1, 3))
    del body["S3_R2"]
    headers, readings, rejects = P.ingest(messages(spark, [(2, "packet", body), (2, "packet", body)]), nodes, versions)
    assert headers.count() == 0 and readings.count() == 0
    assert [(r["seq"], r["reason"]) for r in rejects.collect()] == [(2, "missing key")]


def test_unknown_node_and_early_packets_are_rejected(spark):
    rows = [(1, "packet", packet("n1", 1000)), (2, "register", register("n1", {})),
            (3, "packet", packet("N1", 1000)), (4, "packet", packet("n1", 1000)), (5, "packet", "{not json")]
    nodes, versions, _, _ = registry_after(spark, rows)
    headers, _, rejects = P.ingest(messages(spark, rows), nodes, versions)
    assert [r["id"] for r in headers.collect()] == [4]
    assert sorted((r["seq"], r["reason"]) for r in rejects.collect()) == [
        (1, "unknown node"), (3, "unknown node"), (5, "invalid body")]


def bulletin(spark, rows):
    full = [(fetch, date(2024, 1, 1), date(2024, 1, 8), pos, station, "Ozono", day, hour, value, "µg/mc")
            for fetch, pos, station, day, hour, value in rows]
    return spark.createDataFrame(full, BULLETIN_ROWS)


def test_bulletin_hours_values_and_rejects(spark):
    rows = [(1, 1, "S", "2022-07-29", "24", "41"), (1, 2, "S", "2022-07-29", "07", "0.4"),
            (1, 3, "S", "2022-07-29", "8", "2.5"), (1, 4, "S", "2022-07-29", "9", "-2.5"),
            (1, 5, "S", "2022-07-29", "10", "n.d."), (1, 6, "S", "2022-07-29", "25", "1"),
            (1, 7, "S", "2022-7-29", "1", "1"), (1, 8, "S", "2022-07-29", "1", None), (1, 9, "S", "2022-07-29", "1", "x")]
    accepted, rejects = B.normalize_bulletin(bulletin(spark, rows))
    got = {r["pos"]: (r["ts"], r["value"]) for r in accepted.collect()}
    assert got == {1: (datetime(2022, 7, 29, 0), 41), 2: (datetime(2022, 7, 29, 7), 0),
                   3: (datetime(2022, 7, 29, 8), 3), 4: (datetime(2022, 7, 29, 9), -3),
                   5: (datetime(2022, 7, 29, 10), -1)}
    assert {r["pos"]: r["reason"] for r in rejects.collect()} == {
        6: "bad hour", 7: "bad date", 8: "missing value", 9: "bad value"}
    next_day, _ = B.normalize_bulletin(bulletin(spark, rows[:1]), hour24="next_day")
    assert next_day.first()["ts"] == datetime(2022, 7, 30, 0)


def test_local_clock_gap_gives_one_key(spark):
    rows = [(1, 1, "S", "2022-03-27", "2", "10"), (1, 2, "S", "2022-03-27", "3", "20")]
    accepted, _ = B.normalize_bulletin(bulletin(spark, rows), tz="Europe/Rome")
    table = FD.first_write_wins(accepted).collect()
    assert [(r["value"]) for r in table] == [10]


def test_first_and_last_write_within_one_batch(spark):
    rows = [(1, 1, "S", "2022-07-29", "5", "5"), (2, 1, "S", "2022-07-29", "5", "7")]
    accepted, _ = B.normalize_bulletin(bulletin(spark, rows))
    assert FD.first_write_wins(accepted).first()["value"] == 5
    assert FD.last_write_wins(accepted).first()["value"] == 7


def test_rename_keeps_the_acronym_row(spark):
    ts = datetime(2024, 1, 1, 5)
    table = spark.createDataFrame([("S", "Ozono", ts, 1), ("S", "O3", ts, 2), ("S", "Ozono", T0, 3)],
                                  "station string, pollutant string, ts timestamp, value bigint")
    renamed, dropped = FD.rename_pollutants(table)
    assert sorted((r["pollutant"], r["ts"], r["value"]) for r in renamed.collect()) == [("O3", ts, 2), ("O3", T0, 3)]
    assert [(r["pollutant"], r["value"]) for r in dropped.collect()] == [("Ozono", 1)]
    again, _ = FD.rename_pollutants(renamed)
    assert sorted(again.collect()) == sorted(renamed.collect())


def test_rename_keeps_values_without_a_pollutant(spark):
    table = spark.createDataFrame([("S", None, T0, 26), (None, "Ozono", T0, 3), ("S", "PM10", T0, 4)],
                                  "station string, pollutant string, ts timestamp, value bigint")
    renamed, dropped = FD.rename_pollutants(table)
    got = {(r["station"], r["pollutant"]): r["value"] for r in renamed.collect()}
    assert got == {("S", None): 26, (None, "O3"): 3, ("S", "PM10"): 4}
    assert dropped.isEmpty()


def test_backfill_stops_at_the_first_empty_window(spark):
    rows = [(1, p, "S", "2022-07-29", str(p), "1") for p in (1, 2, 3)] + [(3, p, "S", "2022-07-30", str(p), "1")
                                                                         for p in (1, 2)]
    frame = bulletin(spark, rows).withColumn("window_end", F.date_add("window_start", 90)).unionByName(
        spark.createDataFrame([(2, date(2024, 1, 1), date(2024, 3, 31), 0, None, None, None, None, None, None)],
                              BULLETIN_ROWS))
    kept = {r["fetch_seq"]: (r["lines"], r["kept"]) for r in FJ.backfill_fetches(frame).collect()}
    assert kept == {1: (3, True), 2: (0, False), 3: (2, False)}
    assert FJ.backfill_lines(frame).where("pos >= 1").count() == 3


def test_bulletin_window_plan(spark):
    bounds = spark.createDataFrame([(date(2024, 1, 31), date(2023, 8, 10))], "as_of date, earliest date")
    got = sorted((r["kind"], r["i"], r["window_start"], r["window_end"]) for r in PL.bulletin_windows(bounds).collect())
    assert got == [("backfill", 0, date(2023, 11, 2), date(2024, 1, 31)),
                   ("backfill", 1, date(2023, 8, 4), date(2023, 11, 2)),
                   ("refresh", 0, date(2024, 1, 24), date(2024, 1, 31))]


def responses(spark, bodies):
    return spark.createDataFrame([(i, 7, "backfill", T0, datetime(2023, 1, 1), datetime(2024, 1, 1), body)
                                  for i, body in enumerate(bodies)], OBSERVATION_RESPONSES)


def test_broken_and_empty_responses_give_no_rows(spark):
    frame = responses(spark, ['{"value": []}', "<html>error</html>", '{"value": [{"dataArray": []}]}',
                              '{"value": [{}]}'])
    assert O.flatten_observations(frame).count() == 0
    assert [r["reason"] for r in O.skip_empty_responses(frame).orderBy("fetch_seq").collect()] == [
        "no value", "invalid json", "empty data", "empty data"]


def test_pairs_rounding_rejects_and_new_year(spark):
    body = json.dumps({"value": [{"dataArray": [
        ["2023-12-31T23:00:00Z/2024-01-01T00:00:00Z", 2.5], ["2023-06-01T10:00:00Z/2023-06-01T11:00:00.5Z", -2.5],
        ["no-interval", 1], ["2023-06-01T11:00:00Z/2023-06-01T12:00:00Z", None]]}]})
    catalogue = spark.createDataFrame([(7, "S", "NO2")], "datastream_id bigint, station string, pollutant string")
    good, rejects = O.observation_pairs(responses(spark, [body]), catalogue)
    assert sorted((r["pos"], r["ts"], r["value"]) for r in good.collect()) == [
        (1, datetime(2024, 1, 1, 0, 0), 3), (2, datetime(2023, 6, 1, 11, 0, 1), -3)]
    assert sorted((r["pos"], r["reason"]) for r in rejects.collect()) == [(3, "no interval end"), (4, "no numeric result")]
    inside, _ = FJ.backfill_pairs(responses(spark, [body]), catalogue)
    assert [r["pos"] for r in inside.collect()] == [2]


@pytest.mark.parametrize("repeat", [1, 2])
def test_first_write_insert_is_idempotent(spark, repeat):
    rows = [(1, 1, "S", "2022-07-29", "5", "n.d."), (2, 1, "S", "2022-07-29", "5", "41")]
    accepted, _ = B.normalize_bulletin(bulletin(spark, rows))
    table = spark.createDataFrame([], "station string, pollutant string, ts timestamp, value bigint, origin string, "
                                      "fetch_seq bigint, pos bigint")
    for _ in range(repeat):
        table = table.unionByName(FD.insert_new(table, accepted, "bulletin").drop("month"))
    assert [r["value"] for r in table.collect()] == [-1]
    merged = FD.upsert(table, accepted, "observation_backfill").collect()
    assert [r["value"] for r in merged] == [41]


def test_lines_without_station_or_pollutant_are_stored_once(spark, tmp_path):
    warehouse = create_tables(spark, str(tmp_path / "w"))
    rows = [(1, 1, None, "2022-07-29", "5", "5"), (1, 2, "S", "2022-07-29", "6", "7")]
    accepted, rejects = B.normalize_bulletin(bulletin(spark, rows))
    for _ in range(2):
        FJ.insert_observations_job(spark, warehouse, accepted)
    stored = warehouse.read(spark, "observation").collect()
    assert sorted((r["station"] or "", r["value"]) for r in stored) == [("", 5), ("S", 7)]
    assert rejects.isEmpty()


def test_an_impossible_device_time_rejects_its_packet_only(spark):
    nodes, sensors = registry_after(spark, [(1, "register", register("n1", {}))])[:2]
    rows = [(2, "packet", packet("n1", 1659106799500, slots=())),
            (3, "packet", packet("n1", 1659106799500000000, slots=()))]
    headers, _, rejects = P.ingest(messages(spark, rows), nodes, sensors)
    assert [r["id"] for r in headers.collect()] == [2]
    assert [(r["seq"], r["reason"]) for r in rejects.collect()] == [(3, "bad timestamp")]


def test_reset_empties_partitioned_tables(spark, tmp_path):
    warehouse = create_tables(spark, str(tmp_path / "w"))
    accepted, _ = B.normalize_bulletin(bulletin(spark, [(1, 1, "S", "2022-07-29", "5", "5")]))
    FJ.insert_observations_job(spark, warehouse, accepted)
    create_tables(spark, warehouse.root)
    assert warehouse.read(spark, "observation").count() == 1
    create_tables(spark, warehouse.root, reset=True)
    assert warehouse.read(spark, "observation").isEmpty()


def test_one_kind_alone_ignores_misspelt_slot_keys(spark):
    nodes, sensors = empty_registry(spark)
    body = {"node_id": "n1", "description": None, "lat": 46.0, "lon": 11.0, "S1_ID": "NO2", "Sx_ID": "CO"}
    state = R.initial_nodes(nodes), R.initial_versions(sensors, nodes), messages(spark, [(1, "register", body)])
    _, versions, rejects, _ = R.apply_batch(*state, kinds=("register",))
    assert [(r["slot"], r["description"], r["attrs"]) for r in versions.collect()] == [("S1_ID", "NO2", "{}")]
    assert rejects.count() == 0
    assert [r["reason"] for r in R.apply_batch(*state)[2].collect()] == ["bad slot key"]
