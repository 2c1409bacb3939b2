"""The three models: typed staging, enriched daily rows and the monthly mart.

Each model is a ``DataFrame -> DataFrame`` function, so a job can build them over any silver
history: all of it, rows up to a cutoff, one run's rows merged into stored state, or a stream's
micro-batch. The SQL constants beside them state the same models for DuckDB over a view named
``weather_silver``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import settings
from stratus.functions.columns import (
    iso_weekday,
    month_start,
    rainy_flag,
    temp_midpoint,
    temp_range,
    temperature_band,
    windy_flag,
)
from stratus.operators.aggregates import aliased, mart_aggregates
from stratus.operators.cleaning import KEYS, cast_dates, drop_null_keys, keep_latest
from stratus.schemas import ENRICHED_COLUMNS, MART_COLUMNS, MART_KEYS, SILVER_COLUMNS, STAGING_COLUMNS


def stage_observations(silver: DataFrame) -> DataFrame:
    """Typed staging: one row per (city_name, weather_date), the most recently ingested version.

    NULL keys are dropped first, on stored columns, so the filter reaches the Parquet scan;
    then the latest version per city-day survives (see :func:`stratus.operators.cleaning.keep_latest`
    for the tie rule). Rows are dealt by city and day first: most days have few versions, so merging
    them before the shuffle would make every task sort all it reads, and save little.
    """
    rows = cast_dates(drop_null_keys(silver.select(*SILVER_COLUMNS)))
    return keep_latest(rows.repartition(*KEYS)).select(*STAGING_COLUMNS)


def enrich_observations(
    staging: DataFrame,
    rain_threshold: float = settings.RAIN_THRESHOLD_MM,
    wind_threshold: float = settings.WIND_THRESHOLD_KMH,
) -> DataFrame:
    """Daily metrics, condition flags, temperature band and date parts for every staging row.

    A ``weather_month`` that ``staging`` has already is kept, and with it how rows are dealt by month.
    """
    month = F.col("weather_month") if "weather_month" in staging.columns else month_start("weather_date").alias("weather_month")
    return staging.select(
        *STAGING_COLUMNS,
        temp_range().alias("temp_range_c"),
        temp_midpoint().alias("temp_avg_c"),
        rainy_flag(threshold=rain_threshold).alias("is_rainy"),
        windy_flag(threshold=wind_threshold).alias("is_windy"),
        temperature_band().alias("temperature_category"),
        month,
        iso_weekday("weather_date").alias("day_of_week"),
    ).select(*ENRICHED_COLUMNS)


def monthly_city_summary(enriched: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The mart: sixteen aggregates per (city_name, weather_month) in one hash aggregation.

    ``extra`` aggregates (by output name) are computed in the same grouping and kept after
    the mart's columns, so a job that needs more per city-month does not group twice.
    """
    extra = extra or {}
    aggs = [*aliased(mart_aggregates(), MART_COLUMNS[2:]), *aliased(extra)]
    return enriched.groupBy(*MART_KEYS).agg(*aggs).select(*MART_COLUMNS, *extra)


def mart_from_silver(silver: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The mart of a silver history, with one shuffle of its rows; ``extra`` as in :func:`monthly_city_summary`.

    Rows are dealt by city and month first. So all versions of a day meet, and all days of a month
    after them, and neither the days nor half-made sums of them are sent again.
    """
    typed = cast_dates(drop_null_keys(silver.select(*SILVER_COLUMNS)))
    month = month_start("weather_date")
    dealt = typed.repartition("city_name", month).withColumn("weather_month", month)
    staged = keep_latest(dealt, [*MART_KEYS, "weather_date"])
    return monthly_city_summary(enrich_observations(staged), extra)


STAGING_KEYS = KEYS

# DuckDB text of the three models over a silver relation (by default the view ``weather_silver``).


def stage_observations_sql(silver: str = "weather_silver") -> str:
    return f"""
SELECT city_name, weather_date, temperature_max_c, temperature_min_c, precipitation_mm,
       windspeed_max_kmh, ingested_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY city_name, weather_date
      ORDER BY ingested_date DESC NULLS LAST, temperature_max_c DESC NULLS LAST,
               temperature_min_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
               windspeed_max_kmh DESC NULLS LAST) AS rn
  FROM (
    SELECT city_name, CAST(strptime(weather_date, '%Y-%m-%d') AS DATE) AS weather_date,
           temperature_max_c, temperature_min_c, precipitation_mm, windspeed_max_kmh,
           CAST(strptime(ingested_at, '%Y-%m-%d') AS DATE) AS ingested_date
    FROM {silver}
    WHERE city_name IS NOT NULL AND weather_date IS NOT NULL
  ) typed
) ranked
WHERE rn = 1
"""


def round2_sql(expr: str) -> str:
    """DuckDB text of round2: the double times 100, rounded half away from zero, over 100."""
    return f"(round(CAST({expr} AS DOUBLE) * 100) / 100 + 0.0)"


def _micro_sum_sql(col: str) -> str:
    # Exact sum of the values at six decimals, as an integer number of millionths.
    return f"sum(CAST(round(CAST({col} AS DOUBLE) * 1000000) AS HUGEINT))"


def _decimal_text_to_double_sql(scaled: str, sign: str, scale: int) -> str:
    # ``scaled`` is a non-negative integer holding the value times 10**scale; writing it out as
    # decimal text and casting that gives the double nearest the exact value (no double rounding).
    text = f"CAST({scaled} AS VARCHAR)"
    digits = f"lpad({text}, CAST(greatest(length({text}), {scale + 1}) AS INTEGER), '0')"
    return (
        f"CAST((CASE WHEN {sign} < 0 THEN '-' ELSE '' END) || left({digits}, length({digits}) - {scale})"
        f" || '.' || right({digits}, {scale}) AS DOUBLE)"
    )


def exact_sum_sql(col: str) -> str:
    """Sum of the non-NULL values at six decimals, then the nearest double; NULL when all are NULL."""
    total = _micro_sum_sql(col)
    return _decimal_text_to_double_sql(f"abs({total})", total, 6)


def exact_mean_sql(col: str) -> str:
    """Mean of the non-NULL values at six decimals, divided exactly to 24 decimals, then the nearest double."""
    total = _micro_sum_sql(col)
    quotient = f"(abs({total}) * CAST(1000000000000000000 AS HUGEINT) // count({col}))"
    return _decimal_text_to_double_sql(quotient, total, 24)


def enrich_observations_sql(silver: str = "weather_silver") -> str:
    return f"""
SELECT *,
  {round2_sql('temperature_max_c - temperature_min_c')} AS temp_range_c,
  {round2_sql('(temperature_max_c + temperature_min_c) / 2')} AS temp_avg_c,
  precipitation_mm > 0 AS is_rainy,
  windspeed_max_kmh > 50 AS is_windy,
  CASE WHEN temperature_max_c >= 30 THEN 'hot' WHEN temperature_max_c >= 20 THEN 'warm'
       WHEN temperature_max_c >= 10 THEN 'mild' ELSE 'cold' END AS temperature_category,
  CAST(date_trunc('month', weather_date) AS DATE) AS weather_month,
  CAST(isodow(weather_date) AS BIGINT) AS day_of_week
FROM ({stage_observations_sql(silver)}) staging
"""


def monthly_city_summary_sql(silver: str = "weather_silver") -> str:
    def mean(c: str) -> str:
        return round2_sql(exact_mean_sql(c))

    return f"""
SELECT city_name, weather_month,
  {mean('temperature_max_c')} AS avg_temp_max_c,
  {mean('temperature_min_c')} AS avg_temp_min_c,
  {mean('temp_avg_c')} AS avg_temp_c,
  {round2_sql('max(temperature_max_c)')} AS record_high_c,
  {round2_sql('min(temperature_min_c)')} AS record_low_c,
  {mean('temp_range_c')} AS avg_temp_range_c,
  {round2_sql(exact_sum_sql('precipitation_mm'))} AS total_precipitation_mm,
  count(*) FILTER (WHERE is_rainy) AS rainy_days,
  {mean('windspeed_max_kmh')} AS avg_windspeed_kmh,
  {round2_sql('max(windspeed_max_kmh)')} AS max_windspeed_kmh,
  count(*) FILTER (WHERE is_windy) AS windy_days,
  count(*) FILTER (WHERE temperature_category = 'hot') AS hot_days,
  count(*) FILTER (WHERE temperature_category = 'warm') AS warm_days,
  count(*) FILTER (WHERE temperature_category = 'mild') AS mild_days,
  count(*) FILTER (WHERE temperature_category = 'cold') AS cold_days,
  count(*) AS total_days
FROM ({enrich_observations_sql(silver)}) enriched
GROUP BY city_name, weather_month
"""


STAGE_OBSERVATIONS_SQL = stage_observations_sql()
ENRICH_OBSERVATIONS_SQL = enrich_observations_sql()
MONTHLY_CITY_SUMMARY_SQL = monthly_city_summary_sql()
