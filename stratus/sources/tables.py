"""Reading the recorded tables of a lake folder with their declared schemas.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reading with a declared
schema fixes types at the boundary, and every caller selects only the columns it needs, so the
scan's ``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stratus.schemas import SILVER

LOCATIONS = StructType(
    [
        StructField("location_id", LongType()),
        StructField("name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("elevation_m", DoubleType()),
        StructField("timezone", StringType()),
        StructField("added_on", DateType()),
        StructField("retired_on", DateType()),
    ]
)

RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("location_id", LongType()),
        StructField("run_date", StringType()),
        StructField("object_key", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

MANIFESTS = StructType(
    [
        StructField("manifest_id", LongType()),
        StructField("run_date", StringType()),
        StructField("object_keys", ArrayType(StringType())),
        StructField("created_at", TimestampType()),
    ]
)

ANSWERS = StructType(
    [
        StructField("answer_id", LongType()),
        StructField("run_date", StringType()),
        StructField("location_id", LongType()),
        StructField("attempt", IntegerType()),
        StructField("seconds", DoubleType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

SCHEMAS = {
    "weather_locations": LOCATIONS,
    "weather_responses": RESPONSES,
    "weather_silver": SILVER,
    "weather_redeliveries": RESPONSES,
    "weather_api_answers": ANSWERS,
    "run_manifests": MANIFESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One recorded table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_silver")


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_locations")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_redeliveries")


def api_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_api_answers")


def manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_manifests")
