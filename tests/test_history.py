"""Versions, spells, revisions and repairs on small histories made up for these tests."""

from __future__ import annotations

import datetime

import pytest

from compare import same_rows
from stratus.operators import bronze, history
from stratus.plans import history_queries as H
from stratus.plans import jobs, repairs
from stratus.plans.models import enrich_observations, mart_from_silver, stage_observations
from stratus.schemas import STAGING_COLUMNS
from stratus.sources import tables as T
from weather import body, found, registry, responses, silver

PAIRS = {
    "staging_version_history": (H.staging_version_history, H.STAGING_VERSION_HISTORY_SQL),
    "temperature_band_spells": (H.temperature_band_spells, H.TEMPERATURE_BAND_SPELLS_SQL),
    "repair_city_names": (H.repair_city_names, H.REPAIR_CITY_NAMES_SQL),
    "plan_repair_requests": (lambda spark, tables: H.plan_repair_requests(spark, tables).drop("url"), H.PLAN_REPAIR_REQUESTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, folder, name):
    query, sql = PAIRS[name]
    ok, message = same_rows(query(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}")
    assert ok, message


def test_versions_give_staging_as_of_any_date(spark, data_dir):
    recorded = T.silver(spark, f"{data_dir}/odd").where("weather_date >= '2024-05-20' and weather_date < '2024-07-01'")
    versions = history.version_history(recorded).cache()
    for day in ("2024-05-21", "2024-06-14", "2024-06-15", "2024-12-31"):
        current = versions.where(f"ingested_date <= '{day}' and (valid_to is null or valid_to > '{day}')")
        assert found(current, *STAGING_COLUMNS) == found(jobs.staging_as_of(recorded, day))
    assert found(versions.where("valid_to is null"), *STAGING_COLUMNS) == found(stage_observations(recorded))


def test_spells_end_at_gaps_and_other_bands_only(spark):
    highs = {"2023-12-30": 31.0, "2023-12-31": 30.0, "2024-01-01": 35.0, "2024-01-02": None, "2024-01-03": 5.0, "2024-01-05": 5.0, "2024-01-06": 12.0}
    rows = silver(spark, *[("A", day, high, "2024-02-01") for day, high in highs.items()], ("a", "2023-12-31", 31.0, "2024-02-01"))
    spells = history.band_spells(enrich_observations(stage_observations(rows)))
    assert [(c, str(a), str(b), band, n) for c, a, b, band, n in found(spells)] == [
        ("A", "2023-12-30", "2024-01-01", "hot", 3), ("A", "2024-01-02", "2024-01-03", "cold", 2),
        ("A", "2024-01-05", "2024-01-05", "cold", 1), ("A", "2024-01-06", "2024-01-06", "mild", 1), ("a", "2023-12-31", "2023-12-31", "hot", 1),
    ]


def test_rebuilt_silver_reconciles_and_a_changed_measure_shows_twice(spark, data_dir):
    replayed = H.replay_into(spark, jobs.Lake.fresh(spark, "t-reconcile"), T.responses(spark, f"{data_dir}/sf0.001")).cache()
    assert found(history.unexplained_rows(replayed, replayed)) == []
    one = ("A", "2024-01-01", 5.0, "2024-01-02")
    expected, stored = silver(spark, one, one, one, ("B", "2024-01-01", None, "2024-01-02")), silver(spark, one, ("B", "2024-01-01", None, "2024-01-02"), ("A", "2024-01-01", 5.1, "2024-01-02"))
    assert found(history.unexplained_rows(expected, stored), "temperature_max_c", "bronze_copies", "silver_copies") == [(5.0, 3, 1), (5.1, 0, 1)]


def test_revisions_compare_first_and_last_documents(spark):
    days = [("2025-01-01", 12), ("2025-01-02", 13)]
    pairs = {
        "equal numbers": (body(days), body([("2025-01-01", 12.0), ("2025-01-02", 13.0)])),
        "one changed": (body(days), body([("2025-01-01", 12), ("2025-01-02", 14)])),
        "became bad": (body(days), "<html>"),
        "both bad": ("<html>", body(days) + " more"),
        "one day fewer": (body(days), body(days[:1])),
        "repeated day": (body([days[0]] * 2), body([days[0]])),
        "same repeated days": (body([days[0], ("2025-01-01", None)]), body([("2025-01-01", None), days[0]])),
        "other city": (body(days), body(days, city="There")),
        "escaped": (body(days, city="Nový"), '{"city_name": "Nov\\u00fd"' + body(days)[len('{"city_name": "Here"'):]),
    }
    changed = dict(zip(pairs, (0, 1, 2, 0, 1, 1, 0, 2, 0)))
    for number, (name, (first, last)) in enumerate(pairs.items()):
        rows = [(3 * number, 1, name, 1, 200, first), (3 * number + 1, 1, name, 2, 200, "{}"), (3 * number + 2, 1, name, 2, 200, last)]
        pairs[name] = [*rows, (100 + number, 2, name, 1, 200, body(days)), (200 + number, 3, name, 1, 500, ""), (300 + number, 3, name, 2, 200, "{}")]
    report = history.delivery_revisions(responses(spark, *[row for rows in pairs.values() for row in rows]))
    assert found(report) == sorted((name, 1, n) for name, n in changed.items())


def test_names_are_repaired_once_and_unclear_ones_listed(spark):
    rows = silver(
        spark, ("here ", "2024-01-01", 5.0, "2024-01-02"), ("Here", "2024-01-01", 6.0, "2024-01-01"), ("TWO", "2024-01-01", 7.0, "2024-01-02"),
        ("Two", "2024-01-01", 8.0, "2024-01-02"), ("nobody", "2024-01-01", 9.0, "2024-01-02"), (None, "2024-01-01", 9.0, "2024-01-02"),
    )
    places, lake = registry(spark, (1, "Here"), (2, "Here"), (3, "Two"), (4, "two")), jobs.Lake.fresh(spark, "t-names")
    mart = repairs.repair_city_names(spark, lake, rows, places)
    names = [("Here", 5.0), ("Here", 6.0), ("TWO", 7.0), ("Two", 8.0), ("nobody", 9.0), (None, 9.0)]
    assert found(lake.silver(spark), "city_name", "temperature_max_c") == names
    assert found(lake.versions.read(spark, "unmatched_names")) == [("TWO", 2), ("nobody", 0)]
    once, built = found(lake.silver(spark)), found(mart)
    assert built == found(mart_from_silver(lake.silver(spark)))
    assert found(repairs.repair_city_names(spark, lake, lake.silver(spark), places)) == built
    assert found(lake.silver(spark)) == once


def test_locations_of_one_name_stay_apart(spark, tmp_path):
    days = [("2025-01-01", 10.0), ("2025-01-02", 20.0)]
    responses(
        spark, (1, 1, "2025-01-02", 1, 200, body(days)), (2, 2, "2025-01-02", 1, 200, body([("2025-01-01", 30.0)])), (3, 9, "2025-01-02", 1, 200, body(days)),
        (4, 1, "2025-01-03", 1, 200, body([("2025-01-02", 40.0)], city="Elsewhere")), (5, 2, "2025-01-03", 1, 200, "<html>"),
    ).write.parquet(f"{tmp_path}/weather_responses.parquet")
    registry(spark, (1, "Here"), (2, "Here")).write.parquet(f"{tmp_path}/weather_locations.parquet")
    summary = H.location_monthly_summary(spark, str(tmp_path))
    assert found(summary, "location_id", "city_name", "avg_temp_max_c", "total_days") == [(1, "Here", 25.0, 2), (2, "Here", 30.0, 1), (9, None, 15.0, 2)]


def test_every_reason_for_quarantine(spark):
    good, days = body([("2025-01-01", 12)]), [("2025-01-01", 12), ("2025-01-02", 13)]
    bodies = {
        good: None, "  " + good + "\n": None, body([]): None, body(days, precipitation_sum=[1, 2, 3]): None, body([], precipitation_sum=None): None,
        good + " trailing text": "not_json", good + good: "not_json", good[:-5]: "not_json", "[1]": "not_json", "": "not_json", good + "]": "not_json",
        "{}": "no_daily", '{"daily": {"temperature_2m_max": [1]}}': "no_daily", '{"daily": null}': "no_daily",
        body(days, windspeed_10m_max=[1]): "short_array", body(days, temperature_2m_min=None): "short_array",
        body([("2025-02-29", 1)]): "bad_date", body([("2025-1-1", 1)]): "bad_date", body([(None, 1)]): "bad_date",
    }
    rows = responses(spark, *[(i, i, "2025-01-02", 1, 200, text) for i, text in enumerate(bodies)], (99, 99, "2025-01-02", 1, 503, "<html>"))
    assert found(bronze.quarantine_reasons(rows), "response_id", "reason") == sorted(((i, r) for i, r in enumerate(bodies.values()) if r), key=str)


def test_bodies_are_parsed_once(spark):
    rows = responses(spark, (1, 1, "2025-01-02", 1, 200, body([])))
    for df in (bronze.quarantine_reasons(rows), bronze.flatten_judged(bronze.judged_documents(rows))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson") + plan.lower().count("parse_json") <= 2


def test_replaying_again_clears_dates_that_became_bad(spark):
    lake, day = jobs.Lake.fresh(spark, "t-replay"), "2025-01-02"
    first = [(1, 1, day, 1, 200, body([(day, 5.0)])), (2, 2, "2025-01-03", 1, 200, "<html>")]
    jobs.replay_history(spark, lake, responses(spark, *first))
    assert found(lake.silver(spark), "ingested_at") == [(day,)]
    assert found(lake.versions.read(spark, "quarantine"), "response_id", "reason") == [(2, "not_json")]
    later = [(3, 1, day, 2, 200, "{}"), (4, 2, "2025-01-03", 2, 200, body([("2025-01-03", 6.0)]))]
    for _ in range(2):
        jobs.replay_history(spark, lake, responses(spark, *first, *later))
        assert found(lake.silver(spark), "ingested_at") == [("2025-01-03",)]
        assert found(lake.versions.read(spark, "quarantine"), "response_id", "reason") == [(3, "no_daily")]


def test_only_good_later_deliveries_correct_silver(spark):
    runs = ["2025-01-02", "2025-01-03", "2025-01-04", "2025-01-05"]
    recorded = responses(spark, *[(i, 1, run, 5, 200, body([(run, 1.0)])) for i, run in enumerate(runs)], (8, 2, runs[0], 5, 200, body([(runs[0], 2.0)], city="There")))
    again = responses(
        spark, (10, 1, runs[0], 6, 200, body([(runs[0], 9.0)])), (11, 1, runs[1], 6, 200, "<html>"), (12, 1, runs[2], 4, 200, body([(runs[2], 9.0)])),
        (13, 1, runs[3], 6, 200, body([])), (14, 1, runs[1], 7, 500, ""),
    )
    lake = jobs.Lake.fresh(spark, "t-again")
    lake.replace_silver(silver(spark, *[("Old", run, 0.0, run) for run in runs]))
    for _ in range(2):
        mart = repairs.apply_redeliveries(spark, lake, recorded, again)
        assert found(lake.silver(spark), "city_name", "ingested_at", "temperature_max_c") == [
            ("Here", runs[0], 9.0), ("Old", runs[1], 0.0), ("Old", runs[2], 0.0), ("There", runs[0], 2.0),
        ]
        assert found(mart) == found(mart_from_silver(lake.silver(spark)))
    assert found(lake.versions.read(spark, "corrected_runs")) == [(runs[0],), (runs[3],)]
    assert found(lake.versions.read(spark, "bad_redeliveries"), "response_id", "reason") == [(11, "not_json")]


def test_requests_for_lacking_days(spark):
    day = datetime.date
    places = registry(spark, (1, "Here"), (2, "New", day(2025, 1, 3), None), (3, "Gone", day(2024, 1, 1), day(2025, 1, 1)), (4, "Full", day(2025, 1, 3), None), (5, "Today", day(2025, 1, 5), None))
    rows = [("Here", "2025-01-04", 5.0, "2025-01-05"), ("Here", "2025-01-03", None, "2025-01-04"), ("Here", "2025-01-02", 1.0, "2025-01-06")]
    rows += [("Full", d, 1.0, "2025-01-05") for d in ("2025-01-03", "2025-01-04")]
    plan = repairs.plan_repair_requests(silver(spark, *rows), places, "2025-01-05", past_days=4)
    assert found(plan.drop("url")) == [(1, "Here", day(2025, 1, 1), 3, 4), (2, "New", day(2025, 1, 3), 2, 2)]
    assert "latitude=1&longitude=2&" in plan.first().url and {f"past_days={r.past_days}&" in r.url for r in plan.collect()} == {True}
