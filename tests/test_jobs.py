"""Rerunnable jobs over a lake: reruns, partial replacement, published models, checks."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from stratus import settings
from stratus.plans import jobs
from stratus.plans import queries as Q
from stratus.plans.models import mart_from_silver, monthly_city_summary_sql, stage_observations
from stratus.schemas import SILVER
from stratus.sources import lake as L
from stratus.sources import tables as T


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_silver_rerun_replaces_only_its_date(spark, small):
    folder = settings.new_work_dir(spark, "t-rerun")
    silver = T.silver(spark, small).where("ingested_at >= '2024-12-01'")
    L.write_silver(silver, folder)
    last = silver.agg(F.max("ingested_at")).first()[0]
    L.write_silver(silver.where((F.col("ingested_at") == last) & F.col("city_name").isNotNull()), folder)
    L.write_silver(silver.where((F.col("ingested_at") == last) & F.col("city_name").isNotNull()), folder)
    back = L.scan_silver(spark, folder)
    want = silver.where(~((F.col("ingested_at") == last) & F.col("city_name").isNull()))
    assert rows(back) == rows(want)


def test_empty_batch_is_rejected(spark, small):
    with pytest.raises(L.EmptyBatch):
        L.write_silver(T.silver(spark, small).limit(0), settings.new_work_dir(spark, "t-empty"))


def test_recursive_scan_rejects_integer_measures(spark, tmp_path):
    root = str(tmp_path / "silver-tree")
    os.makedirs(f"{root}/2024/01/02")
    table = pa.table(
        {
            "city_name": ["A"],
            "weather_date": ["2024-01-01"],
            "temperature_max_c": pa.array([12], pa.int32()),
            "temperature_min_c": [1.0],
            "precipitation_mm": [0.0],
            "windspeed_max_kmh": [3.0],
            "ingested_at": ["2024-01-02"],
        }
    )
    pq.write_table(table, f"{root}/2024/01/02/weather_data.parquet")
    with pytest.raises(TypeError):
        L.scan_silver(spark, root, recursive=True)


def test_views_reread_silver_and_mart_is_a_snapshot(spark, small):
    lake = jobs.Lake.fresh(spark, "t-views")
    silver = T.silver(spark, small)
    first_run = silver.agg(F.min("ingested_at")).first()[0]
    lake.replace_silver(silver.where(F.col("ingested_at") == first_run))
    _, enriched, mart = jobs.publish_models(spark, lake)
    before_mart = mart.count()
    lake.replace_silver(silver.where(F.col("ingested_at") > first_run))
    assert spark.table("intermediate.int_weather_enriched").count() == Q.enriched(spark, small).count()
    assert spark.table("marts.mart_city_weather_summary").count() == before_mart
    jobs.publish_models(spark, lake)
    jobs.publish_models(spark, lake)
    assert rows(spark.table("marts.mart_city_weather_summary")) == rows(mart_from_silver(silver))


def test_daily_run_is_repeatable_and_touches_only_its_date(spark, small):
    responses, registry = T.responses(spark, small), T.locations(spark, small)
    run = Q._latest_loadable_date(responses, registry)
    assert run is not None
    lake = Q.seeded_lake(spark, small, "t-daily")
    before = lake.silver(spark).where(F.col("ingested_at") != run)
    before_rows = rows(before)
    jobs.daily_ingest_run(spark, lake, responses, registry, run, fail=False)
    once = rows(lake.silver(spark))
    jobs.daily_ingest_run(spark, lake, responses, registry, run, fail=False)
    twice = rows(lake.silver(spark))
    assert once == twice
    assert rows(lake.silver(spark).where(F.col("ingested_at") != run)) == before_rows
    landed = L.read_bronze(spark, lake.bronze, run)
    assert landed.count() == landed.select("location_id").distinct().count()
    assert spark.read.parquet(lake.manifests).where(F.col("run_date") == run).count() == landed.count()


def test_failing_run_changes_nothing(spark, small):
    responses, registry = T.responses(spark, small), T.locations(spark, small)
    dates = [r[0] for r in responses.select("run_date").distinct().collect()]
    _, failed = jobs.loadable_dates(jobs.run_payloads(responses, registry, dates))
    if not failed:
        pytest.skip("every recorded run can load")
    lake = Q.seeded_lake(spark, small, "t-fail")
    before = rows(lake.silver(spark))
    with pytest.raises(jobs.RunFailed):
        jobs.daily_ingest_run(spark, lake, responses, registry, failed[0])
    assert rows(lake.silver(spark)) == before


def test_catch_up_does_not_depend_on_listed_order(spark, small):
    responses, registry = T.responses(spark, small), T.locations(spark, small)
    dates = sorted(r[0] for r in responses.select("run_date").distinct().collect())[-3:]
    results = []
    for order in (dates, list(reversed(dates))):
        lake = Q.seeded_lake(spark, small, "t-catchup")
        mart, _ = jobs.catch_up_run_dates(spark, lake, responses, registry, order)
        assert rows(mart) == rows(mart_from_silver(lake.silver(spark)))
        results.append(rows(mart))
    assert results[0] == results[1]


def test_catch_up_without_a_loadable_date_returns_this_lakes_mart(spark, small):
    registry = T.locations(spark, small)
    nothing = T.responses(spark, small).where("http_status = 0")
    other = jobs.Lake.fresh(spark, "t-other")
    other.replace_silver(T.silver(spark, small).where("ingested_at between '2023-01-01' and '2023-01-05'"))
    jobs.refresh_models(spark, other, registry, fail=False)
    lake = jobs.Lake.fresh(spark, "t-none")
    lake.replace_silver(T.silver(spark, small).where("ingested_at <= '2022-01-06'"))
    mart, failed = jobs.catch_up_run_dates(spark, lake, nothing, registry, ["2024-12-31", "2024-12-30"])
    assert failed == ["2024-12-30", "2024-12-31"]
    assert rows(mart) == rows(mart_from_silver(lake.silver(spark)))


def test_merge_twice_changes_nothing(spark, small):
    silver = T.silver(spark, small)
    run = Q._latest_run(silver)
    lake = jobs.Lake.fresh(spark, "t-merge")
    first = rows(jobs.merge_silver_run_into_staging(spark, lake, silver, run))
    jobs.merge_run(spark, lake.table("staging_merged"), silver.where(F.col("ingested_at") == run))
    again = rows(jobs.read_partitioned(spark, lake.table("staging_merged"), stage_observations(silver).columns))
    assert first == again == rows(stage_observations(silver))


def test_incremental_mart_for_an_older_run(spark, small):
    silver = T.silver(spark, small)
    runs = sorted(r[0] for r in silver.select("ingested_at").distinct().collect())
    run = runs[len(runs) // 2]
    lake = jobs.Lake.fresh(spark, "t-incr")
    got = jobs.incremental_monthly_summary(spark, lake, silver, run)
    sql = monthly_city_summary_sql(f"(SELECT * FROM weather_silver WHERE ingested_at <= '{run}')")
    ok, msg = same_rows(got, sql, small)
    assert ok, msg


def test_staging_as_of_ignores_later_runs(spark, small):
    silver = T.silver(spark, small)
    runs = sorted(r[0] for r in silver.select("ingested_at").distinct().collect())
    cutoff = runs[len(runs) // 3]
    got = jobs.staging_as_of(silver, cutoff)
    assert rows(got) == rows(stage_observations(silver.where(F.col("ingested_at") <= cutoff)))
    assert rows(jobs.staging_as_of(silver, runs[-1])) == rows(stage_observations(silver))


def test_mart_shuffles_silver_once(spark):
    silver = spark.createDataFrame([("Here", "2025-01-01", 9.0, 1.0, 0.0, 5.0, "2025-01-02")], SILVER)
    plan = mart_from_silver(silver)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
