"""Named queries about revisions, repairs and live loads over a folder of recorded tables.

Like those of :mod:`stratus.plans.queries`, each takes a session and the folder, and returns a
DataFrame; jobs that write do so into a fresh lake. The SQL constants state results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import climate, history
from stratus.operators.profile import document_fields
from stratus.plans import jobs, repairs
from stratus.plans.models import (
    enrich_observations,
    enrich_observations_sql,
    mart_from_silver,
    monthly_city_summary_sql,
    stage_observations,
    stage_observations_sql,
)
from stratus.plans.queries import replay_into, seeded_lake
from stratus.schemas import MART_COLUMNS, MART_METRICS
from stratus.sources import tables as T
from stratus.sources.compaction import compact
from stratus.sources.lake import typed_silver
from stratus.sources.recorded import recorded_fetch


def live_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every run date that the recorded API answers cover, one run after another; the final mart.

    A run date that fails is recorded in the lake with its reasons, and the next one goes on.
    """
    answers, registry = T.api_answers(spark, tables_dir), T.locations(spark, tables_dir)
    lake = seeded_lake(spark, tables_dir, "live")
    loaded = []
    for run_date in sorted(r.run_date for r in answers.select("run_date").distinct().collect()):
        fetch = recorded_fetch(answers.where(F.col("run_date") == run_date))
        try:
            jobs.live_daily_load(spark, lake, run_date, registry, fetch, fail=False)
            loaded.append(run_date)
        except jobs.RunFailed:
            continue
    if not loaded:
        jobs.refresh_models(spark, lake, registry, fail=False)
    return jobs.published_mart(spark)


def staging_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each city-day with the dates between which it was current."""
    return history.version_history(T.silver(spark, tables_dir))


def temperature_band_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat waves, cold spells and other stretches of days in one temperature band, per city."""
    return history.band_spells(enrich_observations(stage_observations(T.silver(spark, tables_dir))))


def reconcile_silver_with_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the recorded run dates that the documents don't explain, and rows that silver lacks."""
    responses = T.responses(spark, tables_dir)
    expected = replay_into(spark, jobs.Lake.fresh(spark, "reconcile"), responses)
    # One row per recorded run date, so few enough for every task.
    dates = F.broadcast(responses.select(F.col("run_date").alias("ingested_at")).distinct())
    return history.unexplained_rows(expected, T.silver(spark, tables_dir).join(dates, "ingested_at", "left_semi"))


def repair_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart after silver's city names got their registered spelling."""
    lake = jobs.Lake.fresh(spark, "names")
    return repairs.repair_city_names(spark, lake, T.silver(spark, tables_dir), T.locations(spark, tables_dir))


def bronze_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, locations whose document was replaced by a later delivery, and silver rows changed."""
    return history.delivery_revisions(T.responses(spark, tables_dir).unionByName(T.redeliveries(spark, tables_dir)))


def location_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary per location instead of per name, so places that share a name stay apart."""
    mart = mart_from_silver(history.location_silver(T.responses(spark, tables_dir)))
    names = T.locations(spark, tables_dir).select("location_id", F.col("name").alias("city_name"))
    by_location = mart.withColumn("location_id", F.col("city_name").cast("long")).drop("city_name")
    return by_location.join(names, "location_id", "left").select("location_id", "weather_month", "city_name", *MART_METRICS)


def replay_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that replaying all recorded responses puts in quarantine, with the reason."""
    lake = jobs.Lake.fresh(spark, "quarantine")
    jobs.replay_history(spark, lake, T.responses(spark, tables_dir))
    return lake.versions.read(spark, "quarantine").select("response_id", "reason")


def apply_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart after responses that were delivered again corrected silver."""
    lake = seeded_lake(spark, tables_dir, "redeliveries")
    return repairs.apply_redeliveries(spark, lake, T.responses(spark, tables_dir), T.redeliveries(spark, tables_dir))


def publish_lake_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marts of three versions: recorded silver, with its recorded run dates replayed, and undone again."""
    responses = T.responses(spark, tables_dir)
    lake = jobs.Lake.fresh(spark, "versions")
    first = repairs.publish_version(spark, lake, T.silver(spark, tables_dir))
    dates = [r.run_date for r in responses.select("run_date").distinct().collect()]
    replayed = replay_into(spark, jobs.Lake.fresh(spark, "replayed"), responses)
    second = repairs.publish_version(spark, lake, replayed, dates)
    third = lake.versions.restore(spark, first)
    marts = [
        lake.versions.read(spark, "mart", version).select(F.lit(version).cast("long").alias("version"), *MART_COLUMNS)
        for version in (first, second, third)
    ]
    return marts[0].unionByName(marts[1]).unionByName(marts[2])


def compact_silver_history(spark: SparkSession, tables_dir: str, most_bytes: int = 128 << 20) -> DataFrame:
    """All silver rows, read back after the files of single runs were merged by month.

    The lake's table ``merged_months`` tells how many files each month had before and has now.
    """
    lake, silver = jobs.Lake.fresh(spark, "compact"), T.silver(spark, tables_dir)
    run_dates = [r[0] for r in silver.select("ingested_at").distinct().collect()]
    keyed = typed_silver(silver).withColumn("part", F.col("ingested_at"))
    daily = lake.versions.write_files(keyed, "silver", F.col("part"), dict.fromkeys(run_dates, 1))
    lake.versions.commit(spark, {"silver": (daily, run_dates)})
    lake.versions.replace(compact(spark, lake.versions, "silver", most_bytes), "merged_months")
    return lake.silver(spark)


def plan_repair_requests(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Requests that would refill lacking days before ``run_date`` (default: the latest in silver)."""
    silver = T.silver(spark, tables_dir)
    run_date = run_date or silver.agg(F.max("ingested_at")).first()[0]
    return repairs.plan_repair_requests(silver, T.locations(spark, tables_dir), run_date)


def yearly_climate_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry and wet spells, the heaviest five days of rain and frost, per city and year."""
    return climate.yearly_indices(enrich_observations(stage_observations(T.silver(spark, tables_dir))))


def monthly_climate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each city's month was against the same month of its other years."""
    return climate.monthly_anomalies(mart_from_silver(T.silver(spark, tables_dir)))


def neighbour_deviation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's daily maximum against the median of its five nearest neighbours'."""
    staged = stage_observations(history.location_silver(T.responses(spark, tables_dir))).where("temperature_max_c is not null")
    observed = staged.select(F.col("city_name").cast("long").alias("location_id"), "weather_date", "temperature_max_c")
    return climate.neighbour_deviations(observed, climate.nearest_locations(T.locations(spark, tables_dir)))


def bronze_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and value type of the recorded API documents, with when each was seen."""
    return document_fields(T.responses(spark, tables_dir))


STAGING_VERSION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT s.* FROM (SELECT DISTINCT ingested_at AS run FROM weather_silver) d,
  LATERAL ({stage_observations_sql("(SELECT * FROM weather_silver WHERE ingested_at = d.run)")}) s
)
SELECT city_name, weather_date, ingested_date, temperature_max_c, temperature_min_c, precipitation_mm, windspeed_max_kmh,
       lead(ingested_date) OVER (PARTITION BY city_name, weather_date ORDER BY ingested_date) AS valid_to
FROM versions
"""

TEMPERATURE_BAND_SPELLS_SQL = f"""
WITH days AS (
  SELECT city_name, weather_date, temperature_category,
         lag(weather_date) OVER w IS DISTINCT FROM weather_date - 1
         OR lag(temperature_category) OVER w IS DISTINCT FROM temperature_category AS starts
  FROM ({enrich_observations_sql()}) e WINDOW w AS (PARTITION BY city_name ORDER BY weather_date)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY city_name ORDER BY weather_date) AS spell FROM days
)
SELECT city_name, min(weather_date) AS start_day, max(weather_date) AS end_day, any_value(temperature_category) AS temperature_category,
       count(*) AS days
FROM numbered GROUP BY city_name, spell
"""

REPAIR_CITY_NAMES_SQL = monthly_city_summary_sql("""(
  SELECT CASE WHEN city_name IN (SELECT name FROM weather_locations) THEN city_name ELSE coalesce(r.name, city_name) END AS city_name,
         weather_date, temperature_max_c, temperature_min_c, precipitation_mm, windspeed_max_kmh, ingested_at
  FROM weather_silver LEFT JOIN (
    SELECT lower(trim(name, ' ')) AS form, min(name) AS name FROM weather_locations
    GROUP BY form HAVING count(DISTINCT name) = 1
  ) r ON r.form = lower(trim(city_name, ' '))
)""")

PLAN_REPAIR_REQUESTS_SQL = f"""
WITH run AS (SELECT CAST(max(ingested_at) AS DATE) AS d FROM weather_silver),
good AS (SELECT DISTINCT city_name, weather_date FROM ({stage_observations_sql()}) s
         WHERE temperature_max_c IS NOT NULL AND temperature_min_c IS NOT NULL),
lacking AS (
  SELECT location_id, name, lat, lon, run.d, CAST(day AS DATE) AS day
  FROM run, weather_locations, unnest(generate_series(run.d - INTERVAL 92 DAY, run.d - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS t(day)
  WHERE added_on <= run.d AND (retired_on IS NULL OR retired_on >= run.d) AND day >= added_on
    AND NOT EXISTS (SELECT 1 FROM good g WHERE g.city_name = name AND g.weather_date = CAST(day AS DATE))
)
SELECT location_id, name, min(day) AS first_day, count(*) AS days, CAST(any_value(d) - min(day) AS BIGINT) AS past_days
FROM lacking GROUP BY location_id, name
"""


YEARLY_CLIMATE_INDICES_SQL = f"""
WITH days AS (SELECT *, year(weather_date) AS y FROM ({enrich_observations_sql()}) e),
spells AS (
  SELECT city_name, y, is_rainy, count(*) AS n FROM (
    SELECT *, weather_date - CAST(row_number() OVER (PARTITION BY city_name, y, is_rainy ORDER BY weather_date) AS INTEGER) AS stretch FROM days
  ) s WHERE is_rainy IS NOT NULL GROUP BY city_name, y, is_rainy, stretch
),
sums AS (
  SELECT a.city_name, a.y, sum(b.precipitation_mm) AS five FROM days a
  JOIN days b ON b.city_name = a.city_name AND b.y = a.y AND b.weather_date BETWEEN a.weather_date AND a.weather_date + 4
  GROUP BY a.city_name, a.y, a.weather_date HAVING count(b.precipitation_mm) = 5
)
SELECT city_name, CAST(y AS INTEGER) AS weather_year,
  coalesce((SELECT max(n) FROM spells s WHERE s.city_name = d.city_name AND s.y = d.y AND NOT is_rainy), 0) AS longest_dry_spell,
  coalesce((SELECT max(n) FROM spells s WHERE s.city_name = d.city_name AND s.y = d.y AND is_rainy), 0) AS longest_wet_spell,
  (SELECT max(five) FROM sums s WHERE s.city_name = d.city_name AND s.y = d.y) AS max_5day_precipitation_mm,
  avg(precipitation_mm) FILTER (WHERE is_rainy) AS wet_day_precipitation_mm,
  count(*) FILTER (WHERE temperature_min_c < 0) AS frost_days, count(*) AS total_days
FROM days d GROUP BY city_name, y
"""

MONTHLY_CLIMATE_ANOMALIES_SQL = f"""
WITH mart AS ({monthly_city_summary_sql()}),
pairs AS (
  SELECT a.city_name, a.weather_month, count(*) AS other_years, any_value(a.total_days) AS total_days,
         avg(b.avg_temp_c) AS normal_temp_c, any_value(a.avg_temp_c) AS t, avg(b.total_precipitation_mm) AS normal_precipitation_mm,
         any_value(a.total_precipitation_mm) AS p, 1 + count(*) FILTER (WHERE b.avg_temp_c > a.avg_temp_c) AS warmth
  FROM mart a JOIN mart b ON a.city_name = b.city_name AND month(a.weather_month) = month(b.weather_month) AND a.weather_month <> b.weather_month
  GROUP BY a.city_name, a.weather_month
)
SELECT city_name, weather_month, other_years, total_days, normal_temp_c, round(t - normal_temp_c, 6) AS temp_anomaly_c, normal_precipitation_mm,
       round(p - normal_precipitation_mm, 6) AS precipitation_anomaly_mm, CASE WHEN t IS NOT NULL THEN warmth END AS warm_rank
FROM pairs
"""
