"""Named queries over small table folders whose rows are made up for these tests."""

from __future__ import annotations

import pytest

from stratus.plans import queries as Q
from stratus.plans.models import mart_from_silver
from weather import body, found, registry, responses, silver

DAYS = [("2025-01-01", 10.0), ("2025-01-02", 20.0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two run dates: one that loads, with two places of one name, and one with a location that fails."""
    folder = str(tmp_path_factory.mktemp("tables"))
    responses(
        spark, (1, 1, "2025-01-02", 1, 503, "<html>"), (2, 1, "2025-01-02", 2, 200, body(DAYS, city="?")), (3, 2, "2025-01-02", 1, 200, body(DAYS[:1])),
        (4, 3, "2025-01-02", 1, 200, body([])), (5, 1, "2025-01-03", 1, 200, body(DAYS)), (6, 2, "2025-01-03", 1, 200, "<html>"), (7, 3, "2025-01-03", 1, 200, body(DAYS)),
    ).write.parquet(f"{folder}/weather_responses.parquet")
    registry(spark, (1, "São Paulo"), (2, "São Paulo"), (3, "Else")).write.parquet(f"{folder}/weather_locations.parquet")
    silver(
        spark, ("Else", "2025-01-01", 1.0, "2025-01-02"), ("Else", "2025-01-01", 3.0, "2025-01-03"), ("Aa", "2025-02-01", 4.0, "2025-02-02"), ("Aa", "2025-01-09", 2.0, "2025-02-02"),
    ).write.parquet(f"{folder}/weather_silver.parquet")
    return folder


def test_request_urls(spark, tables):
    url = Q.build_request_urls(spark, tables).where("location_id = 1").first().url
    assert url.endswith(
        "/forecast?latitude=1&longitude=2&daily=temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max"
        "&past_days=1&forecast_days=1&timezone=auto"
    )


def test_tags_replace_the_city_only(spark, tables):
    tagged = Q.tag_payload_city(spark, tables)
    assert {r.city_name for r in tagged.collect()} == {"São Paulo", "Else"}
    assert found(tagged.where("location_id = 1 and run_date = '2025-01-02'"), "field_names", "fields_kept") == [(["city_name", "daily"], True)]
    assert tagged.count() == 5


def test_landed_documents(spark, tables):
    landed = Q.land_raw_payloads(spark, tables, "2025-01-02")
    assert found(landed) == [
        ("2025-01-02", "weather/2025/01/02/else.json", "Else", 0),
        ("2025-01-02", "weather/2025/01/02/são_paulo.json", "São Paulo", 1), ("2025-01-02", "weather/2025/01/02/são_paulo.json", "São Paulo", 2),
    ]


def test_a_backfill_loads_what_it_can(spark, tables):
    assert found(Q.backfill_run_range(spark, tables)) == [("2025-01-02", "loaded", 3), ("2025-01-03", "failed", 1)]
    assert found(Q.backfill_run_range(spark, tables, "2026-01-01", "2026-01-02")) == []


def test_summaries_come_in_order(spark, tables):
    expected = mart_from_silver(spark.read.parquet(f"{tables}/weather_silver.parquet")).collect()
    assert Q.ordered_monthly_summary(spark, tables).collect() == sorted(expected, key=lambda r: (r.city_name, r.weather_month))
    assert Q.ordered_monthly_summary(spark, tables, by="month").collect() == sorted(expected, key=lambda r: (r.weather_month, r.city_name))
