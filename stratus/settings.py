"""Defaults of the pipeline and where jobs keep their working data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Thresholds of the daily condition flags.
RAIN_THRESHOLD_MM = 0.0
WIND_THRESHOLD_KMH = 50.0

# Temperature bands on the daily maximum, checked top down; anything below (or NULL) is cold.
TEMPERATURE_BANDS = [("hot", 30.0), ("warm", 20.0), ("mild", 10.0)]
DEFAULT_BAND = "cold"
BAND_LABELS = ["hot", "warm", "mild", "cold"]

# The five cities the pipeline fetches when no location registry is given.
DEFAULT_LOCATIONS = [
    ("New York", 40.7128, -74.006),
    ("London", 51.5074, -0.1278),
    ("Tokyo", 35.6762, 139.6503),
    ("Sydney", -33.8688, 151.2093),
    ("Mumbai", 19.076, 72.8777),
]

# Forecast request: four daily variables, one past day and one forecast day, local time zone.
FORECAST_URL_TEMPLATE = (
    "https://api.open-meteo.com/v1/forecast?latitude={lat}&longitude={lon}"
    "&daily=temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max"
    "&past_days=1&forecast_days=1&timezone=auto"
)

# Layers (databases) the models are published in, and their names.
STAGING_LAYER, STAGING_VIEW = "staging", "stg_weather_raw"
INTERMEDIATE_LAYER, ENRICHED_VIEW = "intermediate", "int_weather_enriched"
MART_LAYER, MART_TABLE = "marts", "mart_city_weather_summary"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with the setting absent (tests, a laptop) a private folder is made
    and registered; on a cluster the setting is required, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for working data")
        root = tempfile.mkdtemp(prefix="stratus-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one job's stored tables."""
    return f"{checkpoint_root(spark)}/stratus-work/{purpose}-{uuid.uuid4().hex[:12]}"
