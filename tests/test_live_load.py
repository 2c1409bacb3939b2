"""Live loads of one run date after another, from recorded answers and over a transport made up here."""

from __future__ import annotations

import datetime
import json

import pytest

from stratus.operators import bronze
from stratus.plans import jobs
from stratus.plans.models import mart_from_silver
from stratus.schemas import SILVER
from stratus.sources import http
from stratus.sources import lake as L
from stratus.sources.recorded import recorded_fetch
from stratus.sources.tables import ANSWERS, LOCATIONS


def body(days=("2025-01-01", "2025-01-02"), high=10.0, **changed):
    """A forecast made up for these tests."""
    values = {"temperature_2m_max": high, "temperature_2m_min": 1.5, "precipitation_sum": 0, "windspeed_10m_max": 12}
    return json.dumps({"latitude": 1.0, "daily": {"time": list(days), **{k: [v] * len(days) for k, v in values.items()}, **changed}})


def registry(spark, *names):
    first = datetime.date(2024, 1, 1)
    return spark.createDataFrame([(i, n, 1.0, 2.0, 0.0, None, first, None) for i, n in enumerate(names, 1)], LOCATIONS)


def answers(spark, run_date, *rows):
    """Rows (location, attempt, seconds, status, body), numbered in the order given."""
    return spark.createDataFrame([(i, run_date, *row) for i, row in enumerate(rows)], ANSWERS)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def lake(spark):
    lake = jobs.Lake.fresh(spark, "t-live")
    old = [("Old", "2024-12-30", 3.0, 1.0, 0.0, 5.0, "2024-12-31"), ("Here", "2025-01-01", 3.0, 1.0, 0.0, 5.0, "2025-01-02")]
    lake.replace_silver(spark.createDataFrame(old, SILVER))
    return lake


def test_tries_are_replayed_until_a_good_one(spark):
    requests = bronze.request_urls(registry(spark, "retried", "late", "html", "fifth", "silent", "order"))
    good = body()
    recorded = answers(
        spark, "2025-01-02",
        (1, 2, 1.0, 200, good), (1, 1, 1.0, 503, "<html>"),
        (2, 1, 30.5, 200, good), (2, 2, 30.0, 200, good + " "),
        (3, 1, 1.0, 200, "<html>"), (3, 2, 1.0, 200, "[1]"), (3, 3, 1.0, 200, good + " more"),
        (4, 1, 1.0, 500, ""), (4, 2, 1.0, 500, ""), (4, 3, 1.0, 500, ""), (4, 4, 1.0, 429, ""), (4, 5, 1.0, 200, good),
        (6, 1, 1.0, 200, body(high=1.0)), (6, 1, 1.0, 200, body(high=2.0)), (6, 2, 1.0, 200, body(high=3.0)),
    )
    rows = {r.name: (r.attempts, r.payload, r.error) for r in recorded_fetch(recorded)(requests).collect()}
    assert rows == {
        "retried": (2, good, None), "late": (2, good + " ", None), "html": (3, None, "not_json"),
        "fifth": (4, None, "http 429"), "silent": (None, None, None), "order": (1, body(high=1.0), None),
    }


def test_a_transports_bad_answers_are_retried():
    replies = iter([(200, "<html>"), (503, ""), (200, '{"a": 1} more'), (200, '{"a": 1}')])
    assert http.fetch_with_retries("url", lambda url, timeout: next(replies), 5.0, 3, 0.0) == (200, 4, '{"a": 1}', None)
    assert http.fetch_with_retries("url", lambda url, timeout: (200, "{}"), -1.0, 1, 0.0) == (200, 2, None, "late")


def test_a_run_replaces_its_own_date_only(spark, lake):
    places, fetch = registry(spark, "Here", "There"), recorded_fetch(answers(spark, "2025-01-02", (1, 1, 1.0, 200, body()), (2, 1, 1.0, 200, body(high=20.0))))
    for _ in range(2):
        report = jobs.live_daily_load(spark, lake, "2025-01-02", places, fetch, fail=False)
        assert report.count() == 9
        rows = found(lake.silver(spark).select("city_name", "weather_date", "temperature_max_c", "ingested_at"))
        assert rows == [
            ("Here", "2025-01-01", 10.0, "2025-01-02"), ("Here", "2025-01-02", 10.0, "2025-01-02"), ("Old", "2024-12-30", 3.0, "2024-12-31"),
            ("There", "2025-01-01", 20.0, "2025-01-02"), ("There", "2025-01-02", 20.0, "2025-01-02"),
        ]
        assert found(jobs.published_mart(spark)) == found(mart_from_silver(lake.silver(spark)))
        assert found(L.read_bronze(spark, lake.bronze, "2025-01-02").select("object_key")) == [("weather/2025/01/02/here.json",), ("weather/2025/01/02/there.json",)]
    assert found(lake.versions.read(spark, "runs")) == [("2025-01-02", "loaded", None, 2)]


@pytest.mark.parametrize("bad, reason", [
    ("<html>", "not_json"), ('{"daily": {}}', "no_daily"), (body(precipitation_sum=[0]), "short_array"), (body(days=("2025-02-30",)), "bad_date"), (None, "no_response"),
])
def test_one_failing_location_changes_nothing(spark, lake, bad, reason):
    before = found(lake.silver(spark))
    good = (1, 1, 1.0, 200, body())
    given = answers(spark, "2025-01-02", *([good] if bad is None else [good, (2, 1, 1.0, 200, bad)]))
    with pytest.raises(jobs.RunFailed) as failed:
        jobs.live_daily_load(spark, lake, "2025-01-02", registry(spark, "Here", "There"), recorded_fetch(given))
    assert failed.value.reasons == {reason: 1}
    assert found(lake.silver(spark)) == before
    assert found(lake.versions.read(spark, "runs")) == [("2025-01-02", "failed", reason, 1)]


def test_a_run_without_any_day_empties_its_date(spark, lake):
    given = answers(spark, "2025-01-02", (1, 1, 1.0, 200, body(days=())))
    jobs.live_daily_load(spark, lake, "2025-01-02", registry(spark, "Here"), recorded_fetch(given), fail=False)
    assert [r.city_name for r in lake.silver(spark).collect()] == ["Old"]


def test_without_a_registry_the_default_cities_are_fetched_and_accepted(spark):
    lake = jobs.Lake.fresh(spark, "t-default")
    fetch = lambda requests: http.fetch_all(requests, transport=lambda url, timeout: (200, '{"daily": {"time": ["2025-01-01"], "temperature_2m_max": [9], '
                                            '"temperature_2m_min": [1], "precipitation_sum": [0], "windspeed_10m_max": [7]}}'))
    report = jobs.live_daily_load(spark, lake, "2025-01-02", fetch=fetch)
    assert all(r.passed for r in report.collect())
    assert {r.city_name for r in lake.silver(spark).collect()} == {"New York", "London", "Tokyo", "Sydney", "Mumbai"}
