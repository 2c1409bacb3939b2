"""Monthly (or any period) aggregates of enriched rows, as column expressions.

They are plain expressions so one ``groupBy(...).agg(...)`` computes all of them in a single
hash aggregation with map-side partial aggregation: a hot city sends at most one partial row
per key and map task across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus import settings
from stratus.functions.columns import exact_mean, exact_sum, round2


def day_count() -> dict[str, Column]:
    """Rows per group, NULL measures included: the completeness figure."""
    return {"total_days": F.count(F.lit(1))}


def means() -> dict[str, Column]:
    """Exact means of the non-NULL values, rounded; the midpoint and range average the rounded daily values."""
    return {
        "avg_temp_max_c": round2(exact_mean("temperature_max_c")),
        "avg_temp_min_c": round2(exact_mean("temperature_min_c")),
        "avg_temp_c": round2(exact_mean("temp_avg_c")),
        "avg_temp_range_c": round2(exact_mean("temp_range_c")),
        "avg_windspeed_kmh": round2(exact_mean("windspeed_max_kmh")),
    }


def extremes() -> dict[str, Column]:
    """Record high, record low and strongest wind within the group."""
    return {
        "record_high_c": round2(F.max("temperature_max_c")),
        "record_low_c": round2(F.min("temperature_min_c")),
        "max_windspeed_kmh": round2(F.max("windspeed_max_kmh")),
    }


def precipitation_total() -> dict[str, Column]:
    """Exact total, NULL (not 0) when every day is NULL."""
    return {"total_precipitation_mm": round2(exact_sum("precipitation_mm").cast("double"))}


def flag_counts() -> dict[str, Column]:
    """Days whose flag is true; NULL flags do not count."""
    return {
        "rainy_days": F.count_if(F.coalesce(F.col("is_rainy"), F.lit(False))),
        "windy_days": F.count_if(F.coalesce(F.col("is_windy"), F.lit(False))),
    }


def band_counts(labels=tuple(settings.BAND_LABELS)) -> dict[str, Column]:
    """Days per temperature band; with the default labels they add up to ``total_days``."""
    return {f"{lab}_days": F.count_if(F.col("temperature_category") == F.lit(lab)) for lab in labels}


def mart_aggregates() -> dict[str, Column]:
    """All sixteen mart aggregates keyed by output name."""
    out: dict[str, Column] = {}
    for part in (day_count(), means(), extremes(), precipitation_total(), flag_counts(), band_counts()):
        out.update(part)
    return out


def aliased(aggs: dict[str, Column], order: list[str] | None = None) -> list[Column]:
    """The aggregates as aliased columns, in ``order`` when given."""
    names = order if order is not None else list(aggs)
    return [aggs[n].alias(n) for n in names]
