"""Loads from request plan to table, with answers served from a dictionary.

All answers here are made up for the tests.
"""

import json
from datetime import date, datetime

import pytest

from airweave.plans import feed_jobs as FJ
from airweave.plans import feed_queries as FQ
from airweave.plans.warehouse import Warehouse
from airweave.schemas import DATASTREAMS
from airweave.session import work_dir
from airweave.sources import requests as RQ

HEADER = "Stazione,Inquinante,Data,Ora,Valore,Unità di misura\r\n"
BASE = "https://feed.invalid"


def bulletin_answers(bodies):
    """Answers by address, for windows of ten days that end at 31 January, newest first."""
    return {f"{BASE}/{start},{end}/2,4": body.encode("cp1252") for (start, end), body in zip(WINDOWS, bodies)}


WINDOWS = [(date(2024, 1, 21), date(2024, 1, 31)), (date(2024, 1, 11), date(2024, 1, 21)),
           (date(2024, 1, 1), date(2024, 1, 11)), (date(2023, 12, 22), date(2024, 1, 1))]


@pytest.fixture
def bulletin_load(spark):
    plan = spark.createDataFrame([("backfill", i, *window) for i, window in enumerate(WINDOWS)]
                                 + [("refresh", 0, date(2024, 1, 24), date(2024, 1, 31))],
                                 "kind STRING, i INT, window_start DATE, window_end DATE")
    warehouse, landing = Warehouse(work_dir(spark, "planned")), work_dir(spark, "landed")

    def load(answers):
        FJ.load_planned_bulletins_job(spark, warehouse, plan, BASE, "2,4", answers.__getitem__, landing)
        stored = warehouse.read(spark, "observation").select("station", "pollutant", "ts", "value").collect()
        rejected = warehouse.read(spark, "quarantine").select("source", "reason").collect()
        return sorted(map(tuple, stored), key=str), sorted(map(tuple, rejected)), spark.read.parquet(landing).count()

    return load


def test_first_empty_answer_ends_the_bulletin_history(bulletin_load):
    answers = bulletin_answers([
        HEADER + 'Città,PM10,2024-01-30,24,2.5,µg/mc\r\n"A, ""B""",O3,2024-01-21,3,n.d.,µg/mc\r\n,,2024-01-22,1,x,\r\n',
        HEADER + '"A, ""B""",O3,2024-01-21,3,7,µg/mc\r\n"A, ""B""",O3,2024-01-12,03,9,µg/mc',
        HEADER,
        HEADER + "Old,O3,2023-12-30,1,1,µg/mc"])
    expected = sorted([("Città", "PM10", datetime(2024, 1, 30), 3), ('A, "B"', "O3", datetime(2024, 1, 21, 3), -1),
                       ('A, "B"', "O3", datetime(2024, 1, 12, 3), 9)], key=str)
    first = bulletin_load(answers)
    assert first == (expected, [("bulletin", "bad value")], 4)
    # Everything is landed: a second run needs no service and changes nothing.
    assert bulletin_load({}) == first


def test_failed_and_unreadable_bulletin_answers(bulletin_load):
    answers = bulletin_answers([HEADER + "S,O3,2024-01-30,1,1,x", "<html>busy</html>", HEADER + "S,O3,2024-01-02,1,2,x",
                                HEADER])
    missing = next(iter(answers))
    partly = bulletin_load({url: body for url, body in answers.items() if url != missing})
    assert partly == ([("S", "O3", datetime(2024, 1, 2, 1), 2)], [("bulletin_answer", "not a bulletin")], 3)
    stored, _, landed = bulletin_load(answers)
    assert [row[3] for row in stored] == [2, 1] and landed == 4


def test_observation_years_load_in_plan_order(spark):
    catalogue = spark.createDataFrame([(7, "S", "NO2"), (12, "S", "NO2"), (13, "S", "O3")], DATASTREAMS)
    years = spark.createDataFrame([(y,) for y in (2022, 2023)], "y INT")
    windows = catalogue.crossJoin(years).selectExpr(
        "datastream_id", "station", "pollutant", "make_timestamp(y, 1, 1, 0, 0, 0) AS window_start",
        "make_timestamp(y + 1, 1, 1, 0, 0, 0) AS window_end")
    bodies = {
        # Two datastreams share a label: the larger number is loaded last and wins.
        (7, 2022): [["2022-05-01T00:00:00Z/2022-05-01T01:00:00Z", 1], ["2022-05-01T01:00:00Z/2022-05-01T02:00:00Z", 2]],
        (12, 2022): [["2022-05-01T00:00:00Z/2022-05-01T01:00:00Z", 2.5]],
        # Ends exactly at New Year, which lies in no window.
        (7, 2023): [["2022-12-31T23:00:00Z/2023-01-01T00:00:00Z", 5]],
        (13, 2023): [[f"2023-01-01T00:00:00Z/2023-01-0{1 + i // 8640}T{i // 360 % 24:02}:{i // 6 % 60:02}:{i % 6 * 10:02}Z", i]
                     for i in range(1, 10_001)]}
    plan = RQ.with_url(RQ.observation_backfill_requests(windows, BASE)).collect()
    answers = {row["url"]: b"<html>" for row in plan}
    for row in plan:
        body = bodies.get((row["datastream_id"], row["window_start"].year))
        if body:
            answers[row["url"]] = json.dumps({"value": [{"dataArray": body}]}).encode()
        elif row["datastream_id"] == 12:
            answers[row["url"]] = b'{"value": []}'
    warehouse, landing = Warehouse(work_dir(spark, "planned")), work_dir(spark, "landed")

    def load(transport):
        FJ.load_planned_observations_job(spark, warehouse, windows, catalogue, BASE, transport, landing)
        table = warehouse.read(spark, "observation")
        flagged = warehouse.read(spark, "quarantine").where("source = 'observation_cap'").select("record_key").collect()
        return (sorted((r["ts"], r["value"]) for r in table.where("pollutant = 'NO2'").collect()),
                table.where("pollutant = 'O3'").count(), [r[0] for r in flagged])

    first = load(answers.__getitem__)
    assert first == ([(datetime(2022, 5, 1, 1), 3), (datetime(2022, 5, 1, 2), 2)], 10_000, ["132023"])
    assert load({}.__getitem__) == first


def test_request_addresses_and_encoding(spark, small):
    requests = FQ.plan_feed_requests(spark, small)
    assert requests.columns == ["feed", "mode", "address", "result_format", "selected", "order_by", "filter", "top"]
    counts = {(r["feed"], r["mode"]): r["count"] for r in requests.groupBy("feed", "mode").count().collect()}
    datastreams = counts["observation", "poll"]
    assert counts["observation", "backfill"] == 7 * datastreams and counts["bulletin", "refresh"] == 1
    poll = requests.where("mode = 'poll' AND address LIKE '%(2101)%'").first()
    assert tuple(poll) == ("observation", "poll", "https://observation.invalid/v1.1/Datastreams(2101)/Observations",
                           "dataArray", "phenomenonTime, result", "phenomenonTime desc", None, 10)
    first = requests.where("mode = 'backfill' AND feed = 'observation'").orderBy("address", "filter").first()
    assert first["filter"] == "(phenomenonTime gt 2018-01-01T00:00:00Z) and (phenomenonTime lt 2019-01-01T00:00:00Z)"
    refresh = RQ.with_url(requests.where("mode = 'refresh'")).first()
    assert refresh["url"] == refresh["address"] == "https://bulletin.invalid/csv/2024-03-10,2024-03-17/2,4,6,8,9,15,22,23"
    url = RQ.with_url(requests.where("mode = 'poll' AND address LIKE '%(2101)%'")).first()["url"]
    assert url.endswith("/Observations?$resultFormat=dataArray&$select=phenomenonTime%2C+result"
                        "&$orderby=phenomenonTime+desc&$top=10")
