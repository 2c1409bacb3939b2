"""Named queries over a folder of recorded tables.

Each function takes a session and the folder holding ``weather_silver``, ``weather_locations``,
``weather_responses`` and ``run_manifests`` (one Parquet dataset each) and returns a DataFrame.
They compose the models, operators and jobs of the package; jobs that write do so into a fresh
lake under the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import settings
from stratus.functions.columns import (
    days_in_month,
    exact_mean,
    exact_sum,
    iso_weekday,
    month_start,
    rainy_flag,
    round2,
    slug,
    strict_date,
    temp_midpoint,
    temp_range,
    temperature_band,
    windy_flag,
)
from stratus.operators import aggregates as A
from stratus.operators import bronze
from stratus.functions.payloads import city_tag, daily_array, parse
from stratus.operators.cleaning import cast_dates, drop_null_keys, keep_latest
from stratus.plans import jobs
from stratus.plans.models import (
    MONTHLY_CITY_SUMMARY_SQL,
    STAGE_OBSERVATIONS_SQL,
    ENRICH_OBSERVATIONS_SQL,
    enrich_observations,
    enrich_observations_sql,
    exact_mean_sql,
    exact_sum_sql,
    mart_from_silver,
    monthly_city_summary,
    monthly_city_summary_sql,
    round2_sql,
    stage_observations,
    stage_observations_sql,
)
from stratus.schemas import MART_COLUMNS, MART_KEYS, SILVER_COLUMNS
from stratus.sources import lake as L
from stratus.sources import tables as T

# ---------------------------------------------------------------------------------------------
# Models


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_observations(T.silver(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_observations(staging(spark, tables_dir))


def mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_from_silver(T.silver(spark, tables_dir))


def _monthly(spark: SparkSession, tables_dir: str, *parts: dict) -> DataFrame:
    aggs: dict = {}
    for p in parts:
        aggs.update(p)
    return enriched(spark, tables_dir).groupBy(*MART_KEYS).agg(*A.aliased(aggs))


def monthly_day_counts(spark, tables_dir):
    return _monthly(spark, tables_dir, A.day_count())


def monthly_means(spark, tables_dir):
    return _monthly(spark, tables_dir, A.means())


def monthly_extremes(spark, tables_dir):
    return _monthly(spark, tables_dir, A.extremes())


def monthly_precipitation_totals(spark, tables_dir):
    return _monthly(spark, tables_dir, A.precipitation_total())


def monthly_flag_counts(spark, tables_dir):
    return _monthly(spark, tables_dir, A.flag_counts())


def monthly_band_counts(spark, tables_dir):
    return _monthly(spark, tables_dir, A.band_counts())


def monthly_completeness(spark, tables_dir):
    """Calendar days covered per city-month and the share of the month that is."""
    counts = monthly_day_counts(spark, tables_dir)
    dim = days_in_month("weather_month")
    return counts.select(
        *MART_KEYS,
        "total_days",
        dim.alias("days_in_month"),
        (dim - F.col("total_days")).alias("missing_days"),
        (F.col("total_days") / dim).cast("double").alias("completeness"),
    )


def weekday_temperature_profile(spark, tables_dir):
    """Mean daily maximum per city and ISO weekday over all staged history."""
    return enriched(spark, tables_dir).groupBy("city_name", "day_of_week").agg(
        F.count(F.lit(1)).alias("days"),
        round2(exact_mean("temperature_max_c")).alias("avg_temp_max_c"),
    )


def city_yearly_summary(spark, tables_dir):
    """Yearly figures per city from the daily enriched rows (not from rounded monthly values)."""
    e = enriched(spark, tables_dir).withColumn("weather_year", F.year("weather_date"))
    return e.groupBy("city_name", "weather_year").agg(
        round2(exact_mean("temp_avg_c")).alias("avg_temp_c"),
        round2(F.max("temperature_max_c")).alias("record_high_c"),
        round2(F.min("temperature_min_c")).alias("record_low_c"),
        round2(exact_sum("precipitation_mm").cast("double")).alias("total_precipitation_mm"),
        F.count_if(F.coalesce("is_rainy", F.lit(False))).alias("rainy_days"),
        F.count_if(F.col("temperature_category") == "hot").alias("hot_days"),
        F.count_if(F.col("temperature_category") == "cold").alias("cold_days"),
        F.count(F.lit(1)).alias("total_days"),
    )


def approx_monthly_temperature_quantiles(spark, tables_dir, accuracy: int = 10000):
    """Approximate median and 90th percentile of the daily maximum per city and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy), so
    a group of any size costs fixed memory and merges map-side.
    """
    e = enriched(spark, tables_dir).where(F.col("temperature_max_c").isNotNull())
    q = F.percentile_approx("temperature_max_c", [0.5, 0.9], accuracy)
    return (
        e.groupBy(*MART_KEYS)
        .agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
        .select(*MART_KEYS, "n_days", F.col("_q")[0].alias("p50_max_c"), F.col("_q")[1].alias("p90_max_c"))
    )


def approx_distinct_locations_per_month(spark, tables_dir):
    """HyperLogLog estimate of distinct cities per month, beside the exact silver row count."""
    s = drop_null_keys(T.silver(spark, tables_dir))
    return s.groupBy(month_start(strict_date("weather_date")).alias("weather_month")).agg(
        F.approx_count_distinct("city_name", 0.01).alias("approx_cities"),
        F.count(F.lit(1)).alias("silver_rows"),
    )


# ---------------------------------------------------------------------------------------------
# Row-level steps


def drop_null_keys_query(spark, tables_dir):
    return drop_null_keys(T.silver(spark, tables_dir))


def cast_observation_dates(spark, tables_dir):
    return cast_dates(T.silver(spark, tables_dir))


def keep_latest_version(spark, tables_dir):
    """Latest version per city-day on the raw string columns (ISO strings order like dates)."""
    return keep_latest(drop_null_keys(T.silver(spark, tables_dir)), version="ingested_at").select(*SILVER_COLUMNS)


def _staging_cols(spark, tables_dir, *cols):
    return staging(spark, tables_dir).select("city_name", "weather_date", *cols)


def daily_temp_range(spark, tables_dir):
    return _staging_cols(spark, tables_dir, temp_range().alias("temp_range_c"))


def daily_temp_midpoint(spark, tables_dir):
    return _staging_cols(spark, tables_dir, temp_midpoint().alias("temp_avg_c"))


def rainy_day_flags(spark, tables_dir, threshold: float = settings.RAIN_THRESHOLD_MM):
    return _staging_cols(spark, tables_dir, rainy_flag(threshold=threshold).alias("is_rainy"))


def windy_day_flags(spark, tables_dir, threshold: float = settings.WIND_THRESHOLD_KMH):
    return _staging_cols(spark, tables_dir, windy_flag(threshold=threshold).alias("is_windy"))


def temperature_bands(spark, tables_dir):
    return _staging_cols(spark, tables_dir, temperature_band().alias("temperature_category"))


def month_start_dates(spark, tables_dir):
    return _staging_cols(spark, tables_dir, month_start("weather_date").alias("weather_month"))


def iso_weekdays(spark, tables_dir):
    return _staging_cols(spark, tables_dir, iso_weekday("weather_date").alias("day_of_week"))


def round_half_away(spark, tables_dir):
    s = T.silver(spark, tables_dir).where(F.col("temperature_max_c").isNotNull())
    return s.select(F.col("temperature_max_c").alias("value"), round2("temperature_max_c").alias("rounded"))


# ---------------------------------------------------------------------------------------------
# Reports


def staging_report(spark, tables_dir):
    return staging(spark, tables_dir).orderBy("weather_date", "city_name")


def enriched_report(spark, tables_dir):
    cols = ["city_name", "weather_date", "temp_avg_c", "temp_range_c", "temperature_category", "is_rainy", "is_windy"]
    return enriched(spark, tables_dir).select(*cols).orderBy("weather_date", "city_name")


def summary_report(spark, tables_dir):
    cols = [
        "city_name",
        "weather_month",
        "avg_temp_c",
        "record_high_c",
        "record_low_c",
        "total_precipitation_mm",
        "rainy_days",
        "total_days",
    ]
    return mart(spark, tables_dir).select(*cols).orderBy("city_name", "weather_month")


def swapped_extremes_report(spark, tables_dir):
    st = staging(spark, tables_dir)
    return st.where(F.col("temperature_min_c") > F.col("temperature_max_c")).select(
        "city_name", "weather_date", "temperature_max_c", "temperature_min_c", "ingested_date"
    )


def staging_as_of(spark, tables_dir, cutoff: str | None = None):
    """Staging as it stood after ``cutoff`` (default: the day before the latest run)."""
    s = T.silver(spark, tables_dir)
    return jobs.staging_as_of(s, cutoff or _day_before_latest_run(s))


def mart_revision_diff(spark, tables_dir, cutoff: str | None = None):
    """Mart values changed by runs after ``cutoff`` (default: 30 days before the latest run)."""
    s = T.silver(spark, tables_dir)
    return jobs.mart_revision_diff(s, cutoff or _days_before_latest_run(s, 30))


def _days_before_latest_run(silver: DataFrame, days: int) -> str:
    row = silver.agg(F.date_format(F.date_sub(F.to_date(F.max("ingested_at")), days), "yyyy-MM-dd").alias("d")).first()
    return row["d"]


def _day_before_latest_run(silver: DataFrame) -> str:
    return _days_before_latest_run(silver, 1)


def _latest_run(silver: DataFrame) -> str:
    return silver.agg(F.max("ingested_at").alias("d")).first()["d"]


# ---------------------------------------------------------------------------------------------
# Registry and recorded fetches


def city_slugs(spark, tables_dir):
    return bronze.location_slugs(T.locations(spark, tables_dir))


def slug_collision_report(spark, tables_dir):
    return bronze.slug_collisions(T.locations(spark, tables_dir))


def build_request_urls(spark, tables_dir):
    return bronze.request_urls(T.locations(spark, tables_dir))


def dated_object_keys(spark, tables_dir, leaf: str | None = None):
    return bronze.dated_object_keys(T.responses(spark, tables_dir), T.locations(spark, tables_dir), leaf)


def select_fetched_payloads(spark, tables_dir):
    return bronze.select_fetched_payloads(T.responses(spark, tables_dir))


def tag_payload_city(spark, tables_dir):
    payloads = bronze.select_fetched_payloads(T.responses(spark, tables_dir))
    return bronze.tag_summary(bronze.tagged_payloads(payloads, T.locations(spark, tables_dir)))


def bronze_quarantine_report(spark, tables_dir):
    return bronze.quarantine_reasons(T.responses(spark, tables_dir))


def fetch_attempt_summary(spark, tables_dir):
    return bronze.fetch_attempt_summary(T.responses(spark, tables_dir))


def registry_fetch_coverage(spark, tables_dir):
    return bronze.registry_fetch_coverage(T.responses(spark, tables_dir), T.locations(spark, tables_dir))


def resume_interrupted_runs(spark, tables_dir):
    return bronze.interrupted_runs(T.responses(spark, tables_dir), T.manifests(spark, tables_dir))


def replay_bronze_history(spark, tables_dir):
    """Silver rebuilt from every recorded response, written by run date, with a quarantine."""
    lake = jobs.Lake.fresh(spark, "replay")
    return replay_into(spark, lake, T.responses(spark, tables_dir))


def replay_into(spark: SparkSession, lake: jobs.Lake, responses: DataFrame) -> DataFrame:
    """Flatten the latest document per (location, run date) into ``lake``; returns its silver."""
    jobs.replay_history(spark, lake, responses)
    return lake.silver(spark)


def read_landed_run(spark, tables_dir, run_date: str | None = None):
    """Parse only the documents one run landed: ok payloads of the date, landed, then read back."""
    responses = T.responses(spark, tables_dir)
    d = run_date or _latest_response_date(responses)
    lake = jobs.Lake.fresh(spark, "landed")
    payloads = bronze.select_fetched_payloads(responses.where(F.col("run_date") == F.lit(d))).where(
        F.col("status") == F.lit(bronze.OK)
    )
    docs = payloads.join(T.locations(spark, tables_dir).select("location_id", "name"), "location_id", "left").select(
        "location_id",
        bronze.dated_key("run_date", bronze.json_leaf(F.coalesce("name", F.lit("")))).alias("object_key"),
        F.col("name").alias("city_name"),
        F.col("payload").alias("body"),
        "run_date",
    )
    L.write_bronze(docs, lake.bronze)
    return L.parse_documents(L.read_bronze(spark, lake.bronze, d)).drop("run_date")


def _latest_response_date(responses: DataFrame) -> str:
    return responses.agg(F.max("run_date").alias("d")).first()["d"]


def _latest_loadable_date(responses: DataFrame, registry: DataFrame) -> str | None:
    """The latest run date that can load. The newest are judged first, then twice as many each time."""
    dates = sorted((r["run_date"] for r in responses.select("run_date").distinct().collect()), reverse=True)
    first, more = 0, 1
    while first < len(dates):
        loaded, _ = jobs.loadable_dates(jobs.run_payloads(responses, registry, dates[first : first + more]))
        if loaded:
            return loaded[-1]
        first, more = first + more, 2 * more
    return None


def land_raw_payloads(spark, tables_dir, run_date: str | None = None):
    """Land one run's tagged payloads and return what was landed, read back."""
    responses, registry = T.responses(spark, tables_dir), T.locations(spark, tables_dir)
    d = run_date or _latest_response_date(responses)
    lake = jobs.Lake.fresh(spark, "land")
    payloads = bronze.select_fetched_payloads(responses.where(F.col("run_date") == F.lit(d)))
    tagged = bronze.tagged_payloads(payloads, registry)
    docs = tagged.select(
        "location_id",
        bronze.dated_key("run_date", bronze.json_leaf("name")).alias("object_key"),
        F.col("name").alias("city_name"),
        F.col("tagged").alias("body"),
        "run_date",
    )
    L.write_bronze(docs, lake.bronze)
    landed = L.read_bronze(spark, lake.bronze, d)
    return landed.select(
        "run_date",
        "object_key",
        city_tag(parse("body")).alias("city_name"),
        F.size(daily_array(parse("body"), "time", "string")).cast("int").alias("n_days"),
    ).withColumn("n_days", F.when(F.col("n_days") >= 0, F.col("n_days")))


# ---------------------------------------------------------------------------------------------
# Jobs over a lake seeded with the recorded silver history


def seeded_lake(spark: SparkSession, tables_dir: str, purpose: str) -> jobs.Lake:
    """A fresh lake whose silver holds the recorded silver history, by run date."""
    lake = jobs.Lake.fresh(spark, purpose)
    lake.replace_silver(T.silver(spark, tables_dir), gather=False)
    return lake


def recorded_lake(spark: SparkSession, tables_dir: str, purpose: str) -> jobs.Lake:
    """A fresh lake that reads the recorded silver history where it is, for jobs that don't change it."""
    return replace(jobs.Lake.fresh(spark, purpose), silver_root=f"{tables_dir}/weather_silver.parquet")


def publish_model_views(spark, tables_dir):
    lake = recorded_lake(spark, tables_dir, "views")
    _, enriched_view, _ = jobs.publish_models(spark, lake)
    return enriched_view


def publish_mart_table(spark, tables_dir):
    lake = recorded_lake(spark, tables_dir, "mart")
    _, _, mart_table = jobs.publish_models(spark, lake)
    return mart_table


def ordered_monthly_summary(spark, tables_dir, by: str = "city"):
    """The published mart read back by name, in city-then-month (or month-then-city) order."""
    order = ["city_name", "weather_month"] if by == "city" else ["weather_month", "city_name"]
    return publish_mart_table(spark, tables_dir).select(*MART_COLUMNS).orderBy(*order)


def backfill_run_range(spark, tables_dir, first: str | None = None, last: str | None = None):
    """Reprocess a range of run dates from recorded fetches (default: every recorded run date)."""
    responses, registry = T.responses(spark, tables_dir), T.locations(spark, tables_dir)
    if first is None or last is None:
        r = responses.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).first()
        first, last = first or r["a"], last or r["b"]
    lake = seeded_lake(spark, tables_dir, "backfill")
    return jobs.backfill_run_range(spark, lake, responses, registry, first, last)


def catch_up_run_dates(spark, tables_dir, run_dates: list[str] | None = None):
    """Load a backlog of run dates one after another (default: every recorded run date)."""
    responses, registry = T.responses(spark, tables_dir), T.locations(spark, tables_dir)
    if run_dates is None:
        run_dates = [r["run_date"] for r in responses.select("run_date").distinct().collect()]
    lake = seeded_lake(spark, tables_dir, "catchup")
    final_mart, _ = jobs.catch_up_run_dates(spark, lake, responses, registry, run_dates)
    return final_mart


def merge_silver_run_into_staging(spark, tables_dir, run_date: str | None = None):
    s = T.silver(spark, tables_dir)
    lake = jobs.Lake.fresh(spark, "merge")
    return jobs.merge_silver_run_into_staging(spark, lake, s, run_date or _latest_run(s))


def incremental_monthly_summary(spark, tables_dir, run_date: str | None = None):
    s = T.silver(spark, tables_dir)
    lake = jobs.Lake.fresh(spark, "incremental")
    return jobs.incremental_monthly_summary(spark, lake, s, run_date or _latest_run(s))


# ---------------------------------------------------------------------------------------------
# DuckDB text of the queries above, over views named like the recorded tables. They state what
# each query returns, independently of the Spark plan, and the tests compare the two.

_STG = f"({stage_observations_sql()})"
_ENR = f"({enrich_observations_sql()})"
_MART = f"({monthly_city_summary_sql()})"
_LATEST_RUN = "(SELECT max(ingested_at) FROM weather_silver)"


def _mart_sql(*cols: str) -> str:
    return f"SELECT city_name, weather_month, {', '.join(cols)} FROM {_MART} m"


def _staging_sql(*exprs: str) -> str:
    return f"SELECT city_name, weather_date, {', '.join(exprs)} FROM {_ENR} e"


MONTHLY_DAY_COUNTS_SQL = _mart_sql("total_days")
MONTHLY_MEANS_SQL = _mart_sql("avg_temp_max_c", "avg_temp_min_c", "avg_temp_c", "avg_temp_range_c", "avg_windspeed_kmh")
MONTHLY_EXTREMES_SQL = _mart_sql("record_high_c", "record_low_c", "max_windspeed_kmh")
MONTHLY_PRECIPITATION_TOTALS_SQL = _mart_sql("total_precipitation_mm")
MONTHLY_FLAG_COUNTS_SQL = _mart_sql("rainy_days", "windy_days")
MONTHLY_BAND_COUNTS_SQL = _mart_sql("hot_days", "warm_days", "mild_days", "cold_days")
MONTHLY_COMPLETENESS_SQL = f"""
SELECT city_name, weather_month, total_days, dim AS days_in_month, dim - total_days AS missing_days,
       CAST(total_days AS DOUBLE) / dim AS completeness
FROM (SELECT *, CAST(day(last_day(weather_month)) AS BIGINT) AS dim FROM {_MART} m) t
"""
ORDERED_MONTHLY_SUMMARY_SQL = f"SELECT * FROM {_MART} m ORDER BY city_name, weather_month"
SUMMARY_REPORT_SQL = (
    "SELECT city_name, weather_month, avg_temp_c, record_high_c, record_low_c, total_precipitation_mm, "
    f"rainy_days, total_days FROM {_MART} m ORDER BY city_name, weather_month"
)
STAGING_REPORT_SQL = f"SELECT * FROM {_STG} s ORDER BY weather_date, city_name"
ENRICHED_REPORT_SQL = (
    "SELECT city_name, weather_date, temp_avg_c, temp_range_c, temperature_category, is_rainy, is_windy "
    f"FROM {_ENR} e ORDER BY weather_date, city_name"
)
STAGING_GRAIN_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM {_STG} a) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT city_name, weather_date FROM {_STG} b) d) AS unique_keys
"""
DAILY_TEMP_RANGE_SQL = _staging_sql("temp_range_c")
DAILY_TEMP_MIDPOINT_SQL = _staging_sql("temp_avg_c")
RAINY_DAY_FLAGS_SQL = _staging_sql("is_rainy")
WINDY_DAY_FLAGS_SQL = _staging_sql("is_windy")
TEMPERATURE_BANDS_SQL = _staging_sql("temperature_category")
MONTH_START_DATES_SQL = _staging_sql("weather_month")
ISO_WEEKDAYS_SQL = _staging_sql("day_of_week")
SWAPPED_EXTREMES_REPORT_SQL = (
    "SELECT city_name, weather_date, temperature_max_c, temperature_min_c, ingested_date "
    f"FROM {_STG} s WHERE temperature_min_c > temperature_max_c"
)
ROUND_HALF_AWAY_SQL = f"""
SELECT temperature_max_c AS value, {round2_sql('temperature_max_c')} AS rounded
FROM weather_silver WHERE temperature_max_c IS NOT NULL
"""
DROP_NULL_KEYS_SQL = "SELECT * FROM weather_silver WHERE city_name IS NOT NULL AND weather_date IS NOT NULL"
CAST_OBSERVATION_DATES_SQL = """
SELECT city_name, CAST(strptime(weather_date, '%Y-%m-%d') AS DATE) AS weather_date, temperature_max_c,
       temperature_min_c, precipitation_mm, windspeed_max_kmh,
       CAST(strptime(ingested_at, '%Y-%m-%d') AS DATE) AS ingested_date
FROM weather_silver
"""
KEEP_LATEST_VERSION_SQL = """
SELECT city_name, weather_date, temperature_max_c, temperature_min_c, precipitation_mm, windspeed_max_kmh, ingested_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY city_name, weather_date
      ORDER BY ingested_at DESC NULLS LAST, temperature_max_c DESC NULLS LAST, temperature_min_c DESC NULLS LAST,
               precipitation_mm DESC NULLS LAST, windspeed_max_kmh DESC NULLS LAST) AS rn
  FROM weather_silver WHERE city_name IS NOT NULL AND weather_date IS NOT NULL
) r WHERE rn = 1
"""
WEEKDAY_TEMPERATURE_PROFILE_SQL = f"""
SELECT city_name, day_of_week, count(*) AS days, {round2_sql(exact_mean_sql('temperature_max_c'))} AS avg_temp_max_c
FROM {_ENR} e GROUP BY city_name, day_of_week
"""
CITY_YEARLY_SUMMARY_SQL = f"""
SELECT city_name, CAST(year(weather_date) AS INTEGER) AS weather_year,
  {round2_sql(exact_mean_sql('temp_avg_c'))} AS avg_temp_c,
  {round2_sql('max(temperature_max_c)')} AS record_high_c,
  {round2_sql('min(temperature_min_c)')} AS record_low_c,
  {round2_sql(exact_sum_sql('precipitation_mm'))} AS total_precipitation_mm,
  count(*) FILTER (WHERE is_rainy) AS rainy_days,
  count(*) FILTER (WHERE temperature_category = 'hot') AS hot_days,
  count(*) FILTER (WHERE temperature_category = 'cold') AS cold_days,
  count(*) AS total_days
FROM {_ENR} e GROUP BY city_name, year(weather_date)
"""
ACCEPTED_CITY_CHECK_SQL = f"""
SELECT city_name AS value, count(*) AS n_records FROM {_STG} s
WHERE city_name IS NOT NULL
  AND city_name NOT IN (SELECT name FROM weather_locations WHERE name IS NOT NULL)
GROUP BY city_name
"""
SILVER_ROWS_PER_RUN_SQL = """
SELECT ingested_at, count(*) AS rows, count(DISTINCT city_name) AS cities, count(DISTINCT weather_date) AS days,
       count(*) FILTER (WHERE city_name IS NULL OR weather_date IS NULL) AS null_key_rows
FROM weather_silver GROUP BY ingested_at
"""
SILVER_DUPLICATE_REPORT_SQL = """
SELECT city_name, weather_date, temperature_max_c, temperature_min_c, precipitation_mm, windspeed_max_kmh,
       ingested_at, count(*) AS copies
FROM weather_silver GROUP BY ALL HAVING count(*) > 1
"""
LATE_ROWS_REPORT_SQL = f"""
WITH late AS (
  SELECT *, CAST(weather_date AS DATE) AS d, CAST(ingested_at AS DATE) AS i FROM weather_silver
  WHERE city_name IS NOT NULL AND weather_date IS NOT NULL
    AND CAST(ingested_at AS DATE) - CAST(weather_date AS DATE) > 1
), kept AS ({_STG.strip("()")})
SELECT l.ingested_at, count(*) AS late_rows, min(l.d) AS oldest_day,
       count(*) FILTER (WHERE k.city_name IS NOT NULL AND k.ingested_date = l.i
         AND k.temperature_max_c IS NOT DISTINCT FROM l.temperature_max_c
         AND k.temperature_min_c IS NOT DISTINCT FROM l.temperature_min_c
         AND k.precipitation_mm IS NOT DISTINCT FROM l.precipitation_mm
         AND k.windspeed_max_kmh IS NOT DISTINCT FROM l.windspeed_max_kmh) AS winning_rows
FROM late l LEFT JOIN kept k ON k.city_name = l.city_name AND k.weather_date = l.d
GROUP BY l.ingested_at
"""
STAGING_GAP_REPORT_SQL = f"""
SELECT city_name, prev + 1 AS gap_start, weather_date - 1 AS gap_end, CAST(weather_date - prev - 1 AS BIGINT) AS missing_days
FROM (SELECT city_name, weather_date, lag(weather_date) OVER (PARTITION BY city_name ORDER BY weather_date) AS prev
      FROM {_STG} s) t
WHERE weather_date - prev > 1
"""
CITY_NAME_VARIANT_REPORT_SQL = """
WITH names AS (
  SELECT city_name, lower(trim(city_name, ' ')) AS normal_name, count(*) AS silver_rows
  FROM weather_silver WHERE city_name IS NOT NULL GROUP BY city_name
)
SELECT city_name, normal_name, silver_rows, count(*) OVER (PARTITION BY normal_name) AS variants FROM names
QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
"""
FORECAST_REVISION_STATS_SQL = f"""
WITH typed AS (
  SELECT city_name, CAST(weather_date AS DATE) AS weather_date, CAST(ingested_at AS DATE) AS ingested_date,
         temperature_max_c, temperature_min_c, precipitation_mm, windspeed_max_kmh
  FROM weather_silver WHERE city_name IS NOT NULL AND weather_date IS NOT NULL
), first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_name, weather_date
      ORDER BY ingested_date ASC NULLS LAST, temperature_max_c ASC NULLS LAST, temperature_min_c ASC NULLS LAST,
               precipitation_mm ASC NULLS LAST, windspeed_max_kmh ASC NULLS LAST) AS rn FROM typed) r WHERE rn = 1
), versions AS (
  SELECT city_name, weather_date, count(DISTINCT ingested_date) AS n FROM typed GROUP BY ALL
), days AS (
  SELECT f.city_name, CAST(date_trunc('month', f.weather_date) AS DATE) AS weather_month,
         abs(s.temperature_max_c - f.temperature_max_c) AS change
  FROM first f JOIN versions v USING (city_name, weather_date) JOIN {_STG} s USING (city_name, weather_date)
  WHERE v.n >= 2 AND f.temperature_max_c IS NOT NULL AND s.temperature_max_c IS NOT NULL
)
SELECT city_name, weather_month, count(*) AS revised_days,
       {round2_sql(exact_mean_sql('change'))} AS mean_abs_change, {round2_sql('max(change)')} AS max_abs_change
FROM days GROUP BY city_name, weather_month
"""
STAGING_AS_OF_SQL = stage_observations_sql(
    f"(SELECT * FROM weather_silver WHERE ingested_at <= strftime(CAST({_LATEST_RUN} AS DATE) - 1, '%Y-%m-%d'))"
)
MERGE_SILVER_RUN_INTO_STAGING_SQL = STAGE_OBSERVATIONS_SQL
INCREMENTAL_MONTHLY_SUMMARY_SQL = MONTHLY_CITY_SUMMARY_SQL
PUBLISH_MART_TABLE_SQL = MONTHLY_CITY_SUMMARY_SQL
PUBLISH_MODEL_VIEWS_SQL = ENRICH_OBSERVATIONS_SQL


def _mart_revision_diff_sql() -> str:
    cutoff = f"strftime(CAST({_LATEST_RUN} AS DATE) - 30, '%Y-%m-%d')"
    old = monthly_city_summary_sql(f"(SELECT * FROM weather_silver WHERE ingested_at <= {cutoff})")
    new = MONTHLY_CITY_SUMMARY_SQL
    metrics = MART_COLUMNS[2:]

    def long(src: str, value: str) -> str:
        casts = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in metrics)
        return f"(UNPIVOT (SELECT city_name, weather_month, {casts} FROM ({src}) x) ON {', '.join(metrics)} INTO NAME metric VALUE {value})"

    # UNPIVOT drops NULL values, which is what a missing side means here too.
    return f"""
SELECT coalesce(o.city_name, n.city_name) AS city_name, coalesce(o.weather_month, n.weather_month) AS weather_month,
       coalesce(o.metric, n.metric) AS metric, o.old_value, n.new_value
FROM {long(old, 'old_value')} o FULL OUTER JOIN {long(new, 'new_value')} n
  ON o.city_name = n.city_name AND o.weather_month = n.weather_month AND o.metric = n.metric
WHERE o.old_value IS DISTINCT FROM n.new_value
"""


MART_REVISION_DIFF_SQL = _mart_revision_diff_sql()

CITY_SLUGS_SQL = "SELECT location_id, name, lower(replace(name, ' ', '_')) AS slug FROM weather_locations"
SLUG_COLLISION_REPORT_SQL = f"""
SELECT slug, count(DISTINCT location_id) AS locations, count(DISTINCT name) AS distinct_names
FROM ({CITY_SLUGS_SQL}) s GROUP BY slug HAVING count(DISTINCT location_id) > 1
"""
DATED_OBJECT_KEYS_SQL = """
SELECT r.response_id, k.object_key, coalesce(k.object_key = r.object_key, false) AS matches
FROM weather_responses r LEFT JOIN weather_locations l ON l.location_id = r.location_id,
LATERAL (SELECT 'weather/' || replace(r.run_date, '-', '/') || '/' || lower(replace(l.name, ' ', '_')) || '.json' AS object_key) k
"""
SELECT_FETCHED_PAYLOADS_SQL = """
SELECT location_id, run_date, count(*) AS attempts,
       CASE WHEN count(*) FILTER (WHERE http_status = 200) > 0 THEN 'ok' ELSE 'failed' END AS status,
       arg_max(body, (fetched_at, response_id)) FILTER (WHERE http_status = 200) AS payload
FROM weather_responses GROUP BY location_id, run_date
"""
FETCH_ATTEMPT_SUMMARY_SQL = """
WITH per AS (
  SELECT run_date, location_id, count(*) AS n, count(*) FILTER (WHERE http_status = 200) AS ok,
         count(*) FILTER (WHERE http_status <> 200) AS failed,
         count(*) FILTER (WHERE CAST(timezone('UTC', fetched_at) AS DATE) > CAST(run_date AS DATE) + 1) AS late
  FROM weather_responses GROUP BY run_date, location_id
)
SELECT run_date, count(*) AS locations, count(*) FILTER (WHERE ok = 0) AS failed_locations,
       count(*) FILTER (WHERE n > 1) AS retried_locations, CAST(sum(failed) AS BIGINT) AS failed_attempts,
       CAST(sum(late) AS BIGINT) AS late_responses
FROM per GROUP BY run_date
"""
REGISTRY_FETCH_COVERAGE_SQL = """
WITH dates AS (SELECT DISTINCT run_date FROM weather_responses),
scope AS (
  SELECT d.run_date, l.location_id FROM dates d JOIN weather_locations l
    ON l.added_on <= CAST(d.run_date AS DATE) AND (l.retired_on IS NULL OR l.retired_on >= CAST(d.run_date AS DATE))
),
per AS (SELECT run_date, location_id, max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS ok
        FROM weather_responses GROUP BY ALL)
SELECT d.run_date,
  (SELECT count(*) FROM scope s WHERE s.run_date = d.run_date) AS in_scope,
  (SELECT count(*) FROM per p JOIN scope s USING (run_date, location_id) WHERE p.run_date = d.run_date) AS responded,
  (SELECT count(*) FROM per p JOIN scope s USING (run_date, location_id) WHERE p.run_date = d.run_date AND p.ok = 1) AS succeeded,
  (SELECT count(*) FROM per p WHERE p.run_date = d.run_date
     AND NOT EXISTS (SELECT 1 FROM scope s WHERE s.run_date = p.run_date AND s.location_id = p.location_id)) AS unexpected
FROM dates d
"""
RESUME_INTERRUPTED_RUNS_SQL = """
WITH expected AS (SELECT DISTINCT run_date, object_key FROM weather_responses WHERE http_status = 200),
listed AS (SELECT DISTINCT run_date, unnest(object_keys) AS object_key FROM run_manifests),
missing AS (
  SELECT e.run_date, count(*) AS missing_keys FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.run_date = e.run_date AND l.object_key = e.object_key)
  GROUP BY e.run_date
)
SELECT m.run_date, m.missing_keys,
       (SELECT count(*) FROM listed l WHERE l.run_date = m.run_date) AS listed_keys,
       EXISTS (SELECT 1 FROM run_manifests r WHERE r.run_date = m.run_date) AS has_manifest
FROM missing m
"""
