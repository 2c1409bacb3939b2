"""Jobs that correct a lake after the fact: names, late deliveries, versions to go back to, and gaps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import bronze as B
from stratus.plans import jobs
from stratus.schemas import MART_COLUMNS, PAYLOAD_MEASURES
from stratus.settings import FORECAST_URL_TEMPLATE
from stratus.sources.versions import WHOLE, few_rows

# ---------------------------------------------------------------------------------------------
# City names


def name_repairs(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Silver's city names that aren't registered, with the registered name each stands for.

    Names stand for each other if they are equal without outer spaces and in lower case.
    ``registered_name`` is NULL where no registered name or several are; ``candidates`` counts them.
    """
    normal = lambda name: F.lower(F.btrim(name, F.lit(" ")))
    registered = registry.where("name is not null").select(F.col("name").alias("city_name")).distinct()
    unknown = silver.where("city_name is not null").select("city_name").distinct().join(registered, "city_name", "left_anti")
    by_form = registered.groupBy(normal("city_name").alias("_form")).agg(
        F.count("*").alias("candidates"), F.min("city_name").alias("registered_name")
    )
    found = unknown.withColumn("_form", normal("city_name")).join(by_form, "_form", "left")
    return found.select(
        "city_name",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("registered_name")).alias("registered_name"),
    )


def repair_city_names(spark: SparkSession, lake: jobs.Lake, silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Store ``silver`` in the lake with registered spellings, and return the mart built from it.

    Names that match no registered name, or several, stay as they are and are listed in the lake's
    table ``unmatched_names``. Nothing else about a row changes, and repairing again changes nothing.
    """
    store = lake.versions
    names = store.stored(spark, "name_repairs", store.write(name_repairs(silver, registry), "name_repairs"))
    mended = names.where("registered_name is not null").select("city_name", "registered_name")
    repaired = silver.join(mended, "city_name", "left").withColumn("city_name", F.coalesce("registered_name", "city_name"))
    dates = [r[0] for r in silver.select("ingested_at").distinct().collect()]
    unmatched = store.write(names.where("registered_name is null").select("city_name", "candidates"), "unmatched_names")
    store.commit(spark, {"silver": (lake.write_silver(repaired, gather=False), dates), "unmatched_names": (unmatched, [WHOLE])})
    return jobs.publish_models(spark, lake)[2]


# ---------------------------------------------------------------------------------------------
# Late deliveries


def apply_redeliveries(spark: SparkSession, lake: jobs.Lake, responses: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Correct the run dates for which a later delivery counts, and return the mart rebuilt from silver.

    The latest good document per location and run date counts, from either table, so a bad delivery
    never takes the place of a good document. Where one that was delivered again counts, all silver
    rows of its run date are replaced by those of the date's counting documents. The lake's tables
    ``corrected_runs`` and ``bad_redeliveries`` list these dates and the deliveries that can't be used.
    """
    store = lake.versions
    both = responses.withColumn("redelivered", F.lit(False)).unionByName(redeliveries.withColumn("redelivered", F.lit(True)))
    docs = both.where("http_status = 200").select("response_id", "location_id", "run_date", "fetched_at", "redelivered", "body")
    judged = store.stored(spark, "judged", store.write(B.judged_documents(docs), "judged", "run_date"))
    series = F.struct("redelivered", "city_name", "time", *PAYLOAD_MEASURES)
    counting = (
        judged.where("reason is null")
        .groupBy("location_id", "run_date")
        .agg(F.max_by(series, F.struct("fetched_at", "response_id")).alias("_latest"))
        .select("location_id", "run_date", "_latest.*", F.lit(None).cast("string").alias("reason"))
    )
    dates = [r.run_date for r in counting.where("redelivered").select("run_date").distinct().collect()]
    rows = B.flatten_judged(counting.where(F.col("run_date").isin(dates)))
    listed = {
        "corrected_runs": few_rows(spark, [(d,) for d in sorted(dates)], "run_date string"),
        "bad_redeliveries": B.quarantined(judged.where("redelivered")),
    }
    changes = {"silver": (lake.write_silver(rows), dates)}
    store.commit(spark, changes | {table: (store.write(found, table), [WHOLE]) for table, found in listed.items()})
    return jobs.publish_models(spark, lake, jobs.refreshed_months(spark, lake))[2]


# ---------------------------------------------------------------------------------------------
# Versions of silver and the mart


def publish_version(spark: SparkSession, lake: jobs.Lake, rows: DataFrame, run_dates: Iterable[str] | None = None) -> int:
    """Replace silver's rows of ``run_dates`` and the mart together; returns the new version's number.

    The mart is the lake's table ``mart``. ``lake.silver(spark, n)`` and ``lake.versions.read(spark,
    "mart", n)`` read version n, or without n the newest, and ``lake.versions.restore`` brings one
    back. If the job stops before the end, readers still find the version before it.
    """
    dates = [r[0] for r in rows.select("ingested_at").distinct().collect()] if run_dates is None else list(run_dates)
    store, folder = lake.versions, lake.write_silver(rows, gather=False)
    months = jobs.write_months(spark, lake, store.stored(spark, "silver", folder), dates)
    mart = store.write(store.stored(spark, "months", months).select(*MART_COLUMNS), "mart")
    return store.commit(spark, {"silver": (folder, dates), "months": (months, [WHOLE]), "mart": (mart, [WHOLE])})


# ---------------------------------------------------------------------------------------------
# Gaps


def plan_repair_requests(silver: DataFrame, registry: DataFrame, run_date: str, past_days: int = 92) -> DataFrame:
    """One request per location that would refill the days staging lacks or holds without temperatures.

    Looks at the ``past_days`` days before ``run_date``, from the day a location was added, for the
    locations in scope then. The request reaches back to the oldest such day.
    """
    today = F.lit(run_date).cast("date")
    held = jobs.staging_as_of(silver.where(F.col("weather_date") >= F.date_sub(today, past_days).cast("string")), run_date)
    good = held.where("temperature_max_c is not null and temperature_min_c is not null")
    first = F.greatest(F.date_sub(today, past_days), F.col("added_on"))
    candidates = registry.where(B.in_scope(today) & (first < today)).select(
        "location_id", "name", "lat", "lon", F.explode(F.sequence(first, F.date_sub(today, 1))).alias("day")
    )
    missing = candidates.join(good.select(F.col("city_name").alias("name"), F.col("weather_date").alias("day")), ["name", "day"], "left_anti")
    lacking = missing.groupBy("location_id", "name", "lat", "lon").agg(F.min("day").alias("first_day"), F.count("*").alias("days"))
    reach = F.datediff(today, "first_day").cast("long")
    urls = B.request_urls(lacking, FORECAST_URL_TEMPLATE.replace("past_days=1", "past_days={past_days}"), keep=("first_day", "days"))
    return urls.select("location_id", "name", "first_day", "days", reach.alias("past_days"), F.replace("url", F.lit("{past_days}"), reach.cast("string")).alias("url"))
