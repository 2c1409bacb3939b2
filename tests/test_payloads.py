"""Bronze documents: judging, tagging and flattening ragged daily arrays."""

from __future__ import annotations

import json

import pytest

from stratus.functions.payloads import defect, parse, tag_city
from stratus.operators import bronze

# Made-up response bodies for the tests.
GOOD = {
    "city_name": "London",
    "extra": {"kept": True},
    "daily": {
        "time": ["2024-01-31", "2024-02-01"],
        "temperature_2m_max": [10, -1.0],
        "temperature_2m_min": [4.5, -6.5],
        "precipitation_sum": [0.1, None],
        "windspeed_10m_max": [50.1, None, 3.0],
    },
}


def doc(**daily):
    return json.dumps({"city_name": "X", "daily": daily})


CASES = [
    (json.dumps(GOOD), None),
    ('{"city_name": "X", "daily": {"time": ["2024-01-0', "not_json"),
    ("<html>busy</html>", "not_json"),
    ("[1, 2]", "not_json"),
    (json.dumps({"city_name": "X"}), "no_daily"),
    (doc(temperature_2m_max=[1.0]), "no_daily"),
    (doc(time=["2024-01-01"], temperature_2m_max=[1.0], temperature_2m_min=[1.0], precipitation_sum=[]), "short_array"),
    (doc(time=[], temperature_2m_max=[]), None),
    (
        doc(time=["2024-02-30"], temperature_2m_max=[1], temperature_2m_min=[1], precipitation_sum=[1], windspeed_10m_max=[1]),
        "bad_date",
    ),
]


@pytest.mark.parametrize("body, reason", CASES)
def test_defect_reasons(spark, body, reason):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(defect(parse("body"))).first()[0] == reason


def test_tagging_replaces_city_and_keeps_every_other_field(spark):
    df = spark.createDataFrame([(json.dumps(GOOD), "Londres")], "payload string, name string")
    tagged = json.loads(df.select(tag_city("payload", "name")).first()[0])
    assert tagged["city_name"] == "Londres"
    original = dict(GOOD)
    del original["city_name"]
    for k, v in original.items():
        assert tagged[k] == v
    bad = spark.createDataFrame([("not json", "x"), ("[1]", "x")], "payload string, name string")
    assert [r[0] for r in bad.select(tag_city("payload", "name")).collect()] == [None, None]


def test_select_fetched_payloads_takes_latest_200(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 6, 0)
    rows = [
        (1, 7, "2024-01-01", "k", t, 503, "<html/>"),
        (2, 7, "2024-01-01", "k", t + dt.timedelta(minutes=5), 200, '{"a": 1}'),
        (3, 7, "2024-01-01", "k", t + dt.timedelta(minutes=5), 200, '{"a": 2}'),
        (4, 8, "2024-01-01", "k", t, 500, "{}"),
    ]
    schema = "response_id long, location_id long, run_date string, object_key string, fetched_at timestamp, http_status int, body string"
    got = {r["location_id"]: tuple(r) for r in bronze.select_fetched_payloads(spark.createDataFrame(rows, schema)).collect()}
    assert got[7] == (7, "2024-01-01", 3, "ok", '{"a": 2}')
    assert got[8] == (8, "2024-01-01", 1, "failed", None)
