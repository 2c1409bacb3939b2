"""Following observations through time: versions of a day, spells of days, and what deliveries changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators import bronze as B
from stratus.operators.cleaning import cast_dates, drop_null_keys
from stratus.schemas import MEASURES, SILVER_COLUMNS


def version_history(silver: DataFrame) -> DataFrame:
    """Every version of each city-day, with the dates between which staging held it.

    A version is current from its ``ingested_date`` until ``valid_to``, the date of the next one,
    which is NULL for the newest. So staging as of a date D is the rows with ``ingested_date <= D``
    and ``valid_to`` NULL or later than D. Of several rows of one run, the greatest by the measures
    counts, NULLs last; repeated rows give one. Unchanged measures still make a version.
    """
    keys = ["city_name", "weather_date"]
    versions = cast_dates(drop_null_keys(silver)).groupBy(*keys, "ingested_date").agg(F.max(F.struct(*MEASURES)).alias("_kept"))
    following = F.lead("ingested_date").over(Window.partitionBy(*keys).orderBy("ingested_date"))
    return versions.select(*keys, "ingested_date", "_kept.*", following.alias("valid_to"))


def band_spells(enriched: DataFrame) -> DataFrame:
    """Unbroken stretches of calendar days of one city in one temperature band, single days included.

    Within a city and band, a day's number minus its rank stays the same as long as days follow each
    other, so it names the stretch. A city has one row a day, which bounds what a window holds.
    """
    order = Window.partitionBy("city_name", "temperature_category").orderBy("weather_date")
    stretch = F.unix_date("weather_date") - F.row_number().over(order)
    return (
        enriched.select("city_name", "temperature_category", "weather_date", stretch.alias("_stretch"))
        .groupBy("city_name", "temperature_category", "_stretch")
        .agg(F.min("weather_date").alias("start_day"), F.max("weather_date").alias("end_day"), F.count("*").alias("days"))
        .select("city_name", "start_day", "end_day", "temperature_category", "days")
    )


def unexplained_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Silver rows that two tables hold in different numbers, with ``bronze_copies`` and ``silver_copies``.

    Both are multisets: rows are the same if all columns are, NULL equal to NULL and numbers by value.
    One aggregation over both compares them; copies are added up before the shuffle, so a row repeated
    many times costs no more than one.
    """
    sides = [
        rows.select(*SILVER_COLUMNS, F.lit(bronze).cast("long").alias("_bronze"), F.lit(1 - bronze).cast("long").alias("_silver"))
        for rows, bronze in ((expected, 1), (stored, 0))
    ]
    return (
        sides[0].unionByName(sides[1])
        .groupBy(*SILVER_COLUMNS)
        .agg(F.sum("_bronze").alias("bronze_copies"), F.sum("_silver").alias("silver_copies"))
        .where("bronze_copies <> silver_copies")
    )


def delivery_revisions(responses: DataFrame) -> DataFrame:
    """Per run date: locations whose successful document was replaced later, and silver rows changed by it.

    ``changed_rows`` counts the days of a location whose silver rows differ between its first and its
    last document; a document that can't be flattened has none, and repeated days compare as
    multisets. Only first and last documents are kept when grouping, and only replaced ones are parsed.
    """
    order = F.struct("fetched_at", "response_id")
    replaced = (
        responses.where("http_status = 200")
        .groupBy("run_date", "location_id")
        .agg(F.count("*").alias("_documents"), F.min_by("body", order).alias("_first"), F.max_by("body", order).alias("_last"))
        .where("_documents > 1")
    )
    ends = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("_first").alias("body")), F.struct(F.lit(1).alias("sign"), F.col("_last").alias("body"))))
    judged = B.judged_documents(replaced.select("run_date", "location_id", ends.alias("_end")).select("run_date", "location_id", "_end.*"))
    changed = (
        B.flatten_judged(judged, keep=("location_id", "sign"))
        .groupBy("location_id", *SILVER_COLUMNS)
        .agg(F.sum("sign").alias("_difference"))
        .where("_difference <> 0")
        .select(F.col("ingested_at").alias("run_date"), "location_id", "weather_date")
        .distinct()
        .groupBy("run_date")
        .agg(F.count("*").alias("changed_rows"))
    )
    locations = replaced.groupBy("run_date").agg(F.count("*").alias("replaced_locations"))
    return locations.join(changed, "run_date", "left").select(
        "run_date", "replaced_locations", F.coalesce("changed_rows", F.lit(0)).cast("long").alias("changed_rows")
    )


def location_silver(responses: DataFrame) -> DataFrame:
    """Silver rows of the latest documents, with the location's id as text in place of the city's name.

    The models then treat every location as a city of its own, whatever it is called.
    """
    judged = B.judged_documents(B.latest_documents(responses)).drop("city_name")
    return B.flatten_judged(judged.withColumn("city_name", F.col("location_id").cast("string")))
