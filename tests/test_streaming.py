"""Streams over files that arrive in parts: restarts, replaced documents, and a first batch that fails."""

from __future__ import annotations

import pytest

from stratus import settings
from stratus.plans import jobs
from stratus.plans.models import mart_from_silver, stage_observations
from stratus.sources.versions import Versions
from stratus.streaming import jobs as streams
from weather import body, found, responses, silver


@pytest.fixture()
def root(spark):
    return settings.new_work_dir(spark, "t-streams")


def arrive(df, root):
    df.coalesce(1).write.mode("append").parquet(f"{root}/incoming")


def test_staging_and_mart_after_a_restart(spark, root):
    store, batches = Versions(f"{root}/stored"), [
        silver(spark, ("A", "2024-01-31", 5.0, "2024-02-01"), ("A", "2024-02-01", 31.0, "2024-02-02"), (None, "2024-02-01", 1.0, "2024-02-02")),
        silver(spark, ("A", "2024-02-01", 8.0, "2024-02-01"), ("B", "2024-01-31", 7.0, "2024-02-01")),
        silver(spark, (None, "2024-03-01", 1.0, "2024-03-02")),
        silver(spark, ("A", "2024-02-01", None, "2024-02-03"), ("A", "2024-02-01", None, "2024-02-03")),
    ]
    seen = None
    for batch in batches:
        arrive(batch, root)
        streams.silver_to_mart(spark, f"{root}/incoming", store, f"{root}/checkpoint").awaitTermination()
        seen = batch if seen is None else seen.unionByName(batch)
        assert found(store.read(spark, "staging")) == found(stage_observations(seen))
        assert found(store.read(spark, "mart")) == found(mart_from_silver(seen))


def test_a_later_delivery_takes_the_place_of_a_document(spark, root):
    lake, day, other = jobs.Lake(f"{root}/lake"), "2025-01-02", "2025-01-03"
    batches = [
        [(1, 1, day, 1, 200, body([(day, 5.0)])), (2, 1, other, 1, 200, "<html>")],
        [(3, 1, day, 2, 200, "<html>"), (4, 1, other, 2, 200, body([(other, 6.0)])), (5, 2, day, 2, 503, "")],
        [(6, 1, other, 1, 200, "{}"), (7, 2, other, 3, 200, body([(other, 7.0)], city="There"))],
    ]
    for number, batch in enumerate(batches):
        arrive(responses(spark, *batch), root)
        streams.bronze_to_silver(spark, f"{root}/incoming", lake, f"{root}/checkpoint").awaitTermination()
        replayed = jobs.Lake.fresh(spark, "t-replayed")
        jobs.replay_history(spark, replayed, responses(spark, *[row for rows in batches[: number + 1] for row in rows]))
        assert found(lake.silver(spark)) == found(replayed.silver(spark))
        assert found(lake.versions.read(spark, "quarantine")) == found(replayed.versions.read(spark, "quarantine"))
    assert found(lake.silver(spark), "city_name", "ingested_at") == [("Here", other), ("There", other)]


def test_a_first_batch_that_stops_is_taken_up_again(spark, root, monkeypatch):
    store, rows = Versions(f"{root}/stored"), silver(spark, ("A", "2024-01-31", 5.0, "2024-02-01"))
    arrive(rows, root)
    run = lambda: streams.silver_to_staging(spark, f"{root}/incoming", store, f"{root}/checkpoint").awaitTermination()
    commit = Versions.commit

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    monkeypatch.setattr(Versions, "commit", stop)
    with pytest.raises(Exception, match="stopped before the switch"):
        run()
    monkeypatch.setattr(Versions, "commit", commit)
    run()
    assert found(store.read(spark, "staging")) == found(stage_observations(rows))


def test_each_batch_shuffles_its_rows_once(spark, root, monkeypatch):
    store, plans, put = Versions(f"{root}/stored"), [], Versions._put
    monkeypatch.setattr(Versions, "_put", lambda self, df, table: (plans.append(df._jdf.queryExecution().executedPlan().toString()), put(self, df, table))[1])
    for day in ("2024-02-01", "2024-02-02"):
        arrive(silver(spark, ("A", "2024-01-31", 5.0, day)), root)
        streams.silver_to_staging(spark, f"{root}/incoming", store, f"{root}/checkpoint").awaitTermination()
    assert [plan.count("Exchange rangepartitioning") for plan in plans] == [1, 1]
    assert not any("Exchange hashpartitioning(city_name" in plan or "REBALANCE" in plan for plan in plans)
