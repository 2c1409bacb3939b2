"""Structured Streaming upkeep of staging, the mart and silver as new files arrive.

Each stream reads a folder of Parquet files with a declared schema and applies every
micro-batch with ``foreachBatch`` to stored tables on shared storage:

- the batch's rows are merged into the stored state by the same rule the batch models use
  (latest version per city-day, latest document per location and run date), so the result
  does not depend on arrival order or batch boundaries;
- only the months or run dates that a batch touches are rewritten, and all tables that it
  changes switch to their new rows together (:mod:`stratus.sources.versions`).

Progress is kept in the stream's checkpoint folder. A batch that is replayed after a stop is
merged again with the same outcome, because merging is idempotent: nothing is counted twice.
The stored tables are the whole state; no unbounded state store is kept, so late rows are
accepted without any watermark limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus import settings
from stratus.functions.columns import month_start
from stratus.operators.cleaning import cast_dates, drop_null_keys, keep_latest
from stratus.plans import jobs
from stratus.plans.models import enrich_observations, monthly_city_summary
from stratus.schemas import MART_KEYS, SILVER, SILVER_COLUMNS, STAGING_COLUMNS
from stratus.sources.tables import RESPONSES
from stratus.sources.versions import Versions


def _stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    settings.checkpoint_root(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream: DataFrame, apply, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------------------------
# Silver to staging and the monthly mart


def _merged(spark: SparkSession, store: Versions, rows: DataFrame) -> tuple[str, list[str]] | None:
    """Store the staging months that silver ``rows`` touch, merged with them; (folder, months), or None.

    Rows are shuffled once, by month and city: all versions of a day meet, and the rows of a month lie
    in few files when they are stored as they come.
    """
    month = month_start("weather_date")
    merged = cast_dates(drop_null_keys(rows.select(*SILVER_COLUMNS))).withColumn("weather_month", month)
    months = [r[0] for r in merged.select(F.col("weather_month").cast("string")).distinct().collect()]
    if not months:
        return None
    if any(table == "staging" for table, _ in store.parts(spark)):
        stored = store.read(spark, "staging").withColumn("weather_month", month)
        merged = stored.where(F.col("weather_month").cast("string").isin(months)).unionByName(merged)
    latest = keep_latest(merged.repartitionByRange("weather_month", "city_name"), [*MART_KEYS, "weather_date"])
    return store.write(latest.select(*STAGING_COLUMNS), "staging", month, gather=False), months


def silver_to_staging(
    spark: SparkSession,
    silver_folder: str,
    store: Versions,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep the table ``staging`` of ``store`` current as silver files land in ``silver_folder``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged = _merged(spark, store, batch)
        if merged:
            store.commit(spark, {"staging": merged})

    return _run(_stream(spark, silver_folder, SILVER, files_per_batch), apply, checkpoint, once)


def silver_to_mart(
    spark: SparkSession,
    silver_folder: str,
    store: Versions,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep the tables ``staging`` and ``mart`` of ``store`` current as silver files land.

    The months that a batch touches are merged in staging, and their mart rows are computed anew
    from there, so a revised day replaces its earlier version in every aggregate instead of adding
    to it. Both tables change together.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged = _merged(spark, store, batch)
        if merged:
            folder, months = merged
            mart = monthly_city_summary(enrich_observations(store.stored(spark, "staging", folder)))
            store.commit(spark, {"staging": merged, "mart": (store.write(mart, "mart", "weather_month"), months)})

    return _run(_stream(spark, silver_folder, SILVER, files_per_batch), apply, checkpoint, once)


# ---------------------------------------------------------------------------------------------
# Recorded responses to silver


def bronze_to_silver(
    spark: SparkSession,
    responses_folder: str,
    lake: jobs.Lake,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Turn recorded responses into silver rows as they arrive, quarantining bad documents.

    The latest status-200 document per (location_id, run_date) is kept in the table ``documents``
    of the lake. A batch's documents are merged there, and silver and the quarantine are rebuilt for
    exactly the run dates it touches, so a later delivery takes the place of the earlier document,
    whether either of them is good or bad.
    """
    store = lake.versions

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("http_status") == 200)
        dates = [r.run_date for r in arrived.select("run_date").distinct().collect()]
        if not dates:
            return
        if any(table == "documents" for table, _ in store.parts(spark)):
            arrived = store.read(spark, "documents").where(F.col("run_date").isin(dates)).unionByName(arrived)
        whole = F.struct("fetched_at", "response_id", *[c for c in RESPONSES.names if c not in ("fetched_at", "response_id", "location_id", "run_date")])
        latest = arrived.groupBy("location_id", "run_date").agg(F.max_by(whole, F.struct("fetched_at", "response_id")).alias("_latest"))
        folder = store.write(latest.select("location_id", "run_date", "_latest.*").select(*RESPONSES.names), "documents", "run_date")
        docs = store.stored(spark, "documents", folder).select("response_id", "location_id", "run_date", "body")
        jobs.flatten_documents(spark, lake, docs, also={"documents": folder})

    return _run(_stream(spark, responses_folder, RESPONSES, files_per_batch), apply, checkpoint, once)
