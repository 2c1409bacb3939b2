"""Column expressions shared by the models, reports and checks.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus import settings


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Two decimal places, halves away from zero, on the double ``x * 100``.

    ``F.round(x, 2)`` rounds the decimal text of ``x`` instead, so 0.145 would give 0.15;
    here the double 0.145 * 100 = 14.499... gives 0.14. Adding 0.0 turns -0.0 into 0.0.
    """
    return F.round(_col(x) * F.lit(100.0), 0) / F.lit(100.0) + F.lit(0.0)


EXACT_DECIMAL = "decimal(18,6)"


def exact_sum(x: Column | str) -> Column:
    """Sum of the non-NULL doubles in decimal arithmetic, so it does not depend on row order.

    NULL when every input is NULL. Values are taken at six decimals.
    """
    return F.sum(_col(x).cast(EXACT_DECIMAL))


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-NULL values, divided in decimal arithmetic and then made a double.

    The decimal sum is exact and the quotient keeps 16 decimals, so the double is the one
    nearest the true mean whatever the row order or the split of rows across tasks.
    NULL when every input is NULL.
    """
    return (exact_sum(x) / F.count(_col(x)).cast("decimal(20,0)")).cast("double")


def temp_range(hi: Column | str = "temperature_max_c", lo: Column | str = "temperature_min_c") -> Column:
    """Daily range, maximum minus minimum, to two places; may be negative."""
    return round2(_col(hi) - _col(lo))


def temp_midpoint(hi: Column | str = "temperature_max_c", lo: Column | str = "temperature_min_c") -> Column:
    """Mean of the two daily extremes, to two places."""
    return round2((_col(hi) + _col(lo)) / F.lit(2.0))


def rainy_flag(mm: Column | str = "precipitation_mm", threshold: float = settings.RAIN_THRESHOLD_MM) -> Column:
    """True when precipitation is strictly above the threshold; NULL stays NULL."""
    return _col(mm) > F.lit(float(threshold))


def windy_flag(kmh: Column | str = "windspeed_max_kmh", threshold: float = settings.WIND_THRESHOLD_KMH) -> Column:
    """True when the maximum wind is strictly above the threshold; NULL stays NULL."""
    return _col(kmh) > F.lit(float(threshold))


def temperature_band(
    hi: Column | str = "temperature_max_c",
    bands: Sequence[tuple[str, float]] = settings.TEMPERATURE_BANDS,
    default: str = settings.DEFAULT_BAND,
) -> Column:
    """First band whose inclusive lower bound the maximum reaches; NULL falls to the default."""
    expr = None
    for label, lower in bands:
        cond = _col(hi) >= F.lit(float(lower))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def month_start(day: Column | str) -> Column:
    """First day of the month as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(day), "month")


def iso_weekday(day: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (``dayofweek`` makes Sunday 1)."""
    return (F.weekday(_col(day)) + F.lit(1)).cast("long")


def days_in_month(month: Column | str) -> Column:
    """Calendar days of the month holding the date, leap years counted."""
    return F.dayofmonth(F.last_day(_col(month))).cast("long")


def try_strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` exactly, or NULL for anything else (``2024-02-30``, ``2024-01``).

    Spark's own date cast rejects impossible days, but forgives a sign, outer spaces and whatever
    follows a ``T`` or a space. Of ten characters with hyphens at positions 5 and 8 and digits at
    either end, it accepts none of these. Plain comparisons and one cast stay far cheaper inside
    generated code than a regular expression or a formatter per row.
    """
    t = _col(text)
    digit = lambda position: F.substring(t, position, 1).between(F.lit("0"), F.lit("9"))
    hyphen = lambda position: F.substring(t, position, 1) == F.lit("-")
    return F.when((F.length(t) == F.lit(10)) & digit(1) & hyphen(5) & hyphen(8) & digit(10), t.try_cast("date"))


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``; any other non-NULL text fails the query, whatever the ANSI setting."""
    t = _col(text)
    wrong = F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), t)).cast("date")
    return F.coalesce(try_strict_date(t), F.when(t.isNotNull(), wrong))


def slug(name: Column | str) -> Column:
    """File-name slug of a location name: each space becomes ``_``, then lower case."""
    return F.lower(F.translate(_col(name), " ", "_"))


def dated_key(run_date: Column | str, leaf: Column | str) -> Column:
    """Object key ``weather/YYYY/MM/DD/<leaf>`` from an ISO run date."""
    parts = F.split(_col(run_date), "-")
    return F.concat_ws("/", F.lit("weather"), parts.getItem(0), parts.getItem(1), parts.getItem(2), _col(leaf))


def json_leaf(name: Column | str) -> Column:
    """Leaf of a landed document: ``<slug>.json``."""
    return F.concat(slug(name), F.lit(".json"))


SILVER_LEAF = "weather_data.parquet"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def plain_number(x: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, in plain notation.

    Spark renders doubles with the shortest round-trip digits but switches to scientific
    notation outside [1e-3, 1e7); the decimal cast re-expands those digits.
    """
    text = _col(x).cast("string")
    return F.when(
        F.upper(text).contains("E"),
        F.regexp_replace(
            F.regexp_replace(_col(x).cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ""
        ),
    ).otherwise(F.regexp_replace(text, r"\.0$", ""))
