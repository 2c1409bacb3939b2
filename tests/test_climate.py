"""Climate indices, neighbours and document profiles against plain computations."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from compare import same_rows
from stratus.plans import history_queries as H
from weather import  responses

PAIRS = {
    "yearly_climate_indices": (H.yearly_climate_indices, H.YEARLY_CLIMATE_INDICES_SQL),
    "monthly_climate_anomalies": (H.monthly_climate_anomalies, H.MONTHLY_CLIMATE_ANOMALIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, folder, name):
    query, sql = PAIRS[name]
    ok, message = same_rows(query(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}")
    assert ok, message


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, place) for place in (a, b))
    across = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(across))))


def nearest(places, k):
    return sorted(
        (i, j, d) for i, here in places.items() for d, j in sorted((metres(here, there), j) for j, there in places.items() if j != i)[:k]
    )
