"""Versioned tables: what readers find after replacing, emptying, stopping and going back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus import settings
from stratus.plans import jobs, repairs
from stratus.plans.models import mart_from_silver
from stratus.schemas import SILVER
from stratus.sources.compaction import compact, file_sizes
from stratus.sources.versions import Versions

DAY = "day"


def table(spark, *rows):
    return spark.createDataFrame(rows, "day string, value int")


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark):
    return Versions(settings.new_work_dir(spark, "t-versions"))


def test_parts_are_replaced_emptied_and_brought_back(spark, store):
    assert store.newest(spark) == 0 and store.parts(spark) == {}
    first = store.replace(table(spark, ("a", 1), ("a", 1), ("b", 2), (None, 3)), "t", DAY)
    second = store.replace(table(spark, ("a", 9)), "t", DAY)
    third = store.replace(table(spark, ("c", 4)), "t", DAY, parts=["b", "c"])
    whole = [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    assert (first, second, third) == (1, 2, 3)
    assert found(store.read(spark, "t")) == [("a", 9), ("c", 4), (None, 3)]
    assert found(store.read(spark, "t", 2)) == [("a", 9), ("b", 2), (None, 3)]
    assert found(store.read(spark, "t", 1)) == sorted(whole, key=str)
    assert store.restore(spark, 1) == 4
    assert found(store.read(spark, "t")) == sorted(whole, key=str)
    assert found(store.read(spark, "t", 3)) == [("a", 9), ("c", 4), (None, 3)]


def test_rows_are_out_of_sight_until_committed(spark, store):
    store.replace(table(spark, ("a", 1)), "t", DAY)
    folder = store.write(table(spark, ("a", 2)), "t", DAY)
    assert found(store.read(spark, "t")) == [("a", 1)]
    assert found(store.stored(spark, "t", folder)) == [("a", 2)]
    store.commit(spark, {"t": (folder, ["a"])})
    assert found(store.read(spark, "t")) == [("a", 2)]


def test_a_view_reads_the_version_in_force(spark, store):
    store.replace(table(spark, ("a", 1)), "t", DAY)
    spark.sql("CREATE DATABASE IF NOT EXISTS staging")
    spark.sql(f"CREATE OR REPLACE VIEW staging.t_versions AS SELECT * FROM {store.relation('t')}")
    store.replace(table(spark, ("a", 5), ("b", 6)), "t", DAY)
    assert found(spark.table("staging.t_versions")) == [("a", 5), ("b", 6)]


def test_a_first_write_that_stops_leaves_nothing_behind(spark, store):
    failing = table(spark, ("a", 1)).withColumn("value", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        store.replace(failing, "t", DAY)
    assert store.newest(spark) == 0
    store.replace(table(spark, ("a", 2)), "t", DAY)
    assert found(store.read(spark, "t")) == [("a", 2)]


def silver(spark, *rows):
    return spark.createDataFrame([(city, day, high, 1.0, 0.0, 5.0, run) for city, day, high, run in rows], SILVER)


def test_silver_and_mart_change_together(spark, monkeypatch):
    lake = jobs.Lake.fresh(spark, "t-publish")
    old = silver(spark, ("A", "2024-01-01", 5.0, "2024-01-02"), ("B", "2024-02-01", 6.0, "2024-02-02"))
    first = repairs.publish_version(spark, lake, old)
    monkeypatch.setattr(Versions, "commit", lambda *_: pytest.fail("stopped before the switch"))
    with pytest.raises(pytest.fail.Exception):
        repairs.publish_version(spark, lake, silver(spark, ("A", "2024-01-01", 7.0, "2024-01-02")))
    monkeypatch.undo()
    assert found(lake.silver(spark)) == found(old)
    assert found(lake.versions.read(spark, "mart")) == found(mart_from_silver(old))
    second = repairs.publish_version(spark, lake, silver(spark, ("A", "2024-01-01", 7.0, "2024-01-02")), ["2024-01-02", "2024-02-02"])
    assert found(lake.versions.read(spark, "mart")) == found(mart_from_silver(lake.silver(spark)))
    assert [r.city_name for r in lake.versions.read(spark, "mart").collect()] == ["A"]
    lake.versions.restore(spark, first)
    assert found(lake.silver(spark)) == found(old)
    assert found(lake.versions.read(spark, "mart")) == found(mart_from_silver(old))
    assert lake.versions.read(spark, "mart", second).count() == 1


def test_a_table_that_fails_to_build_stays_readable(spark):
    from stratus.sources import lake as L

    folder = settings.new_work_dir(spark, "t-publish-table")
    L.publish_table(table(spark, ("a", 1)), "marts", "t_published", folder)
    with pytest.raises(Exception, match="stopped"):
        L.publish_table(table(spark, ("a", 2)).withColumn("value", F.raise_error(F.lit("stopped")).cast("int")), "marts", "t_published", folder)
    assert found(spark.table("marts.t_published")) == [("a", 1)]
    assert found(L.publish_table(table(spark, ("b", 3)), "marts", "t_published", folder)) == [("b", 3)]
    other = L.publish_table(table(spark, ("b", 3)).withColumn("more", F.lit("x")), "marts", "t_published", folder)
    assert found(other) == [("b", 3, "x")]


def test_files_of_a_month_are_merged_once(spark):
    lake = jobs.Lake.fresh(spark, "t-compact")
    runs = [silver(spark, (None, "2024-01-01", 0.1, run), (None, "2024-01-01", 0.1, run)) for run in ("2024-01-02", "2024-01-03", "2024-02-01")]
    for run in runs:
        lake.replace_silver(run)
    whole = found(lake.silver(spark))
    merged = compact(spark, lake.versions, "silver")
    assert found(merged) == [("2024-01", 2, 1), ("2024-02", 1, 1)]
    assert found(lake.silver(spark)) == whole
    version = lake.versions.newest(spark)
    assert found(compact(spark, lake.versions, "silver")) == [("2024-01", 1, 1), ("2024-02", 1, 1)]
    assert lake.versions.newest(spark) == version
    lake.replace_silver(silver(spark, ("B", "2024-01-01", 7.0, "2024-01-03")))
    assert found(lake.silver(spark)) == found(runs[0].unionAll(runs[2]).unionAll(silver(spark, ("B", "2024-01-01", 7.0, "2024-01-03"))))
    assert found(compact(spark, lake.versions, "silver"))[0] == ("2024-01", 2, 1)


def test_a_large_month_keeps_several_files_and_a_stopped_merge_changes_nothing(spark, monkeypatch):
    lake = jobs.Lake.fresh(spark, "t-compact-large")
    rows = silver(spark, *[(f"C{i}", "2024-01-01", float(i), f"2024-01-{i % 9 + 1:02}") for i in range(900)])
    days = {f"2024-01-{day:02}": 1 for day in range(1, 10)}
    store = lake.versions
    store.commit(spark, {"silver": (store.write_files(rows.withColumn("part", F.col("ingested_at")), "silver", F.col("part"), days), days)})
    monkeypatch.setattr(Versions, "commit", lambda *_: pytest.fail("stopped before the switch"))
    with pytest.raises(pytest.fail.Exception):
        compact(spark, store, "silver")
    monkeypatch.undo()
    assert found(lake.silver(spark)) == found(rows)
    size = file_sizes(spark, store, "silver").first()
    assert size.files == 9
    ((_, before, after),) = found(compact(spark, store, "silver", most_bytes=size.bytes // 3))
    assert before == 9 and 1 < after < 9
    assert found(lake.silver(spark)) == found(rows)
    version = store.newest(spark)
    compact(spark, store, "silver", most_bytes=size.bytes // 3)
    assert store.newest(spark) == version


def test_small_files_are_joined_whole_by_a_task_for_each_new_file(spark, monkeypatch):
    lake, days = jobs.Lake.fresh(spark, "t-compact-whole"), [f"2024-{month}-{day:02}" for month in ("01", "02") for day in range(1, 28)]
    rows = silver(spark, *[(f"C{i}", "2024-01-01", float(i), day) for day in days for i in range(3)])
    store, written, put = lake.versions, [], Versions._put
    store.commit(spark, {"silver": (store.write_files(rows.withColumn("part", F.col("ingested_at")), "silver", F.col("part"), dict.fromkeys(days, 1)), days)})
    monkeypatch.setattr(Versions, "_put", lambda self, df, table: (written.append(df), put(self, df, table))[1])
    size = file_sizes(spark, store, "silver").first()
    assert {r.files_before for r in compact(spark, store, "silver", most_bytes=size.bytes // 2 + 1).collect()} == {27}
    assert written[0].rdd.getNumPartitions() == 4
    assert "Exchange hashpartitioning(xxhash64" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert found(lake.silver(spark)) == found(rows)


def test_a_stored_history_is_taken_over_without_moving_rows(spark, store):
    """Each task writes what it reads, in that order."""
    rows = table(spark, ("b", 1), ("a", 2), ("b", 3)).coalesce(1)
    folder = store.write(rows, "t", DAY, gather=False)
    assert [r.value for r in store.stored(spark, "t", folder).collect()] == [1, 2, 3]
    store.commit(spark, {"t": (folder, ["a", "b"])})
    assert found(store.read(spark, "t")) == [("a", 2), ("b", 1), ("b", 3)]
