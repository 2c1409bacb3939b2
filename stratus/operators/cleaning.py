"""Row-level cleaning of silver: NULL keys, date typing and keeping the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import strict_date
from stratus.schemas import MEASURES

KEYS = ["city_name", "weather_date"]


def drop_null_keys(df: DataFrame, keys: Sequence[str] = tuple(KEYS)) -> DataFrame:
    """Rows whose keys are all non-NULL; empty names and NULL measures stay.

    A plain filter on stored columns, so it is pushed into the Parquet scan.
    """
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def cast_dates(df: DataFrame) -> DataFrame:
    """Type the observed day and the ingestion day; text that is not ``yyyy-MM-dd`` fails."""
    return df.select(
        "city_name",
        strict_date("weather_date").alias("weather_date"),
        *MEASURES,
        strict_date("ingested_at").alias("ingested_date"),
    )


def keep_latest(
    df: DataFrame,
    keys: Sequence[str] = tuple(KEYS),
    version: str = "ingested_date",
    ascending: bool = False,
) -> DataFrame:
    """One row per key: the latest version, then the greatest measures (NULLs last), whole row kept.

    The other columns are packed into a struct ordered (version, measures..., rest) and the
    group's ``max`` of it is taken. Struct comparison goes field by field with a NULL field
    below any value, which is exactly "greatest version, then each measure descending with
    NULLs last"; with ``ascending`` the ``min`` gives the exact reverse (the first version,
    NULLs first). Being an aggregation, it is combined on the map side: a city-day delivered
    many times sends at most one partial row per map task across the shuffle, and identical
    repeated rows collapse to one.
    """
    rest = [c for c in df.columns if c not in keys and c != version and c not in MEASURES]
    packed = F.struct(*[F.col(c) for c in [version, *MEASURES, *rest]])
    pick = F.min(packed) if ascending else F.max(packed)
    return df.groupBy(*keys).agg(pick.alias("_version")).select(
        *[F.col(c) for c in keys], *[F.col(f"_version.{c}").alias(c) for c in [version, *MEASURES, *rest]]
    ).select(*df.columns)
