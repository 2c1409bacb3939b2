"""Declared schemas of every layer, in column order."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MEASURES = ["temperature_max_c", "temperature_min_c", "precipitation_mm", "windspeed_max_kmh"]

# Names of the daily arrays in a response payload, in the order of MEASURES.
PAYLOAD_MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max"]

SILVER = StructType(
    [
        StructField("city_name", StringType()),
        StructField("weather_date", StringType()),
        StructField("temperature_max_c", DoubleType()),
        StructField("temperature_min_c", DoubleType()),
        StructField("precipitation_mm", DoubleType()),
        StructField("windspeed_max_kmh", DoubleType()),
        StructField("ingested_at", StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

STAGING = StructType(
    [
        StructField("city_name", StringType()),
        StructField("weather_date", DateType()),
        StructField("temperature_max_c", DoubleType()),
        StructField("temperature_min_c", DoubleType()),
        StructField("precipitation_mm", DoubleType()),
        StructField("windspeed_max_kmh", DoubleType()),
        StructField("ingested_date", DateType()),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING.fields]

ENRICHED_EXTRA = [
    "temp_range_c",
    "temp_avg_c",
    "is_rainy",
    "is_windy",
    "temperature_category",
    "weather_month",
    "day_of_week",
]
ENRICHED_COLUMNS = STAGING_COLUMNS + ENRICHED_EXTRA

MART = StructType(
    [
        StructField("city_name", StringType()),
        StructField("weather_month", DateType()),
        StructField("avg_temp_max_c", DoubleType()),
        StructField("avg_temp_min_c", DoubleType()),
        StructField("avg_temp_c", DoubleType()),
        StructField("record_high_c", DoubleType()),
        StructField("record_low_c", DoubleType()),
        StructField("avg_temp_range_c", DoubleType()),
        StructField("total_precipitation_mm", DoubleType()),
        StructField("rainy_days", LongType()),
        StructField("avg_windspeed_kmh", DoubleType()),
        StructField("max_windspeed_kmh", DoubleType()),
        StructField("windy_days", LongType()),
        StructField("hot_days", LongType()),
        StructField("warm_days", LongType()),
        StructField("mild_days", LongType()),
        StructField("cold_days", LongType()),
        StructField("total_days", LongType()),
    ]
)
MART_COLUMNS = [f.name for f in MART.fields]
MART_KEYS = ["city_name", "weather_month"]
MART_METRICS = MART_COLUMNS[2:]

# Typed bronze document: what flattening reads from a payload.
BRONZE = StructType(
    [
        StructField("city_name", StringType()),
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m_max", ArrayType(DoubleType())),
        StructField("temperature_2m_min", ArrayType(DoubleType())),
        StructField("precipitation_sum", ArrayType(DoubleType())),
        StructField("windspeed_10m_max", ArrayType(DoubleType())),
    ]
)

CHECK_REPORT = StructType(
    [
        StructField("model", StringType()),
        StructField("test", StringType()),
        StructField("column_name", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)
