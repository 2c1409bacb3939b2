"""Monthly rows that a lake keeps: only months that a load changed are computed again."""

from __future__ import annotations

import pytest

from stratus.plans import jobs, repairs
from stratus.plans.models import mart_from_silver
from weather import body, found, registry, responses, silver


@pytest.fixture()
def computed(monkeypatch):
    """The (city, day) pairs from which each mart is built."""
    seen = []

    def build(rows, extra=None):
        seen.append(found(rows, "city_name", "weather_date"))
        return mart_from_silver(rows, extra)

    monkeypatch.setattr(jobs, "mart_from_silver", build)
    return seen


OLD = [("A", "2024-01-31", 5.0, "2024-02-01"), ("A", "2024-02-01", 6.0, "2024-02-02"), ("B", "2024-03-01", None, "2024-03-02")]


def test_a_refresh_computes_only_months_that_changed(spark, computed):
    lake, names = jobs.Lake.fresh(spark, "t-months"), registry(spark, (1, "A"))
    lake.replace_silver(silver(spark, *OLD))
    jobs.refresh_models(spark, lake, names, fail=False)
    lake.replace_silver(silver(spark, ("A", "2024-03-01", 7.0, "2024-02-02")))
    report = jobs.refresh_models(spark, lake, names, fail=False)
    assert computed[1] == [("A", "2024-03-01"), ("B", "2024-03-01")]
    assert found(jobs.published_mart(spark)) == found(mart_from_silver(lake.silver(spark)))
    assert found(report.where("not passed"), "model", "column_name", "failures") == [("mart", "avg_temp_c", 1), ("staging", "city_name", 1), ("staging", "temperature_max_c", 1)]
    lake.versions.restore(spark, 1)
    jobs.refresh_models(spark, lake, names, fail=False)
    assert found(jobs.published_mart(spark)) == found(mart_from_silver(silver(spark, *OLD)))


def test_a_version_computes_only_months_that_it_changes(spark, computed):
    lake = jobs.Lake.fresh(spark, "t-months-version")
    repairs.publish_version(spark, lake, silver(spark, *OLD))
    repairs.publish_version(spark, lake, silver(spark, ("A", "2024-02-02", 7.0, "2024-02-02")))
    assert computed[1] == [("A", "2024-02-02")]
    assert found(lake.versions.read(spark, "mart")) == found(mart_from_silver(lake.silver(spark)))


def test_redeliveries_compute_only_months_that_they_change(spark, computed):
    lake = jobs.Lake.fresh(spark, "t-months-redelivered")
    lake.replace_silver(silver(spark, *OLD))
    jobs.refreshed_months(spark, lake)
    late = responses(spark, (1, 1, "2024-02-01", 5, 200, body([("2024-01-31", 9.0)], "A")))
    mart = repairs.apply_redeliveries(spark, lake, late.limit(0), late)
    assert computed[1] == [("A", "2024-01-31")]
    assert found(mart) == found(mart_from_silver(lake.silver(spark)))


def test_a_backlog_computes_all_months_once(spark, computed):
    lake, names = jobs.Lake.fresh(spark, "t-months-backlog"), registry(spark, (1, "A"))
    lake.replace_silver(silver(spark, *OLD))
    runs = [(i, 1, f"2024-04-0{i}", i, 200, body([(f"2024-04-0{i}", 9.0)], "A")) for i in (2, 3)]
    mart, failed = jobs.catch_up_run_dates(spark, lake, responses(spark, *runs), names, ["2024-04-03", "2024-04-02"])
    assert not failed and len(computed) == 2
    assert computed[1] == [("A", "2024-04-02"), ("A", "2024-04-03")]
    assert found(mart) == found(mart_from_silver(lake.silver(spark)))
