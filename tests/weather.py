"""Weather rows and API bodies that the tests make up."""

from __future__ import annotations

import datetime
import json

from stratus.schemas import SILVER
from stratus.sources.tables import LOCATIONS, RESPONSES

NAMES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max"]


def body(days, city="Here", **changed):
    """A forecast with (day, maximum) pairs; ``changed`` replaces arrays."""
    measures = {name: [high if name == NAMES[0] else 1.5 for _, high in days] for name in NAMES}
    return json.dumps({"city_name": city, "daily": {"time": [day for day, _ in days], **measures, **changed}})


def responses(spark, *rows):
    """Rows (id, location, run date, hour fetched, status, body)."""
    start = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, place, run, "key", start + datetime.timedelta(hours=hour), status, text) for i, place, run, hour, status, text in rows], RESPONSES
    )


def silver(spark, *rows):
    """Rows (city, day, maximum, run date)."""
    return spark.createDataFrame([(city, day, high, 1.5, 1.5, 1.5, run) for city, day, high, run in rows], SILVER)


def registry(spark, *rows):
    """Rows (id, name), or (id, name, added on, retired on)."""
    first = datetime.date(2024, 1, 1)
    full = [(*row, first, None)[:4] if len(row) == 2 else row for row in rows]
    return spark.createDataFrame([(i, name, 1.0, 2.0, 0.0, None, added, retired) for i, name, added, retired in full], LOCATIONS)


def found(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)
