"""Rerunnable jobs over a lake: daily ingest, model refresh, backfill, catch-up and incremental upkeep.

A :class:`Lake` names the folders of one deployment (bronze, silver, published tables,
reports). Every job reads its inputs as DataFrames, replaces whole run dates or months and
returns what it wrote read back from storage, so a job interrupted by a lost executor or driver
can simply be run again. Silver is kept in versions: readers find a run date's old rows until all
of its new ones are stored.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import settings
from stratus.functions.columns import dated_key, json_leaf, month_start, strict_date
from stratus.functions.payloads import defect, parse, tag_city, with_parsed
from stratus.operators import bronze as B
from stratus.operators.checks import ChecksFailed, check_report, check_report_of_months, failed_rows, staging_nulls
from stratus.operators.cleaning import keep_latest
from stratus.operators.flatten import flatten_series
from stratus.plans import views
from stratus.plans.models import enrich_observations, mart_from_silver, monthly_city_summary, stage_observations
from stratus.schemas import MART_COLUMNS, MART_KEYS, MART_METRICS, SILVER_COLUMNS, STAGING_COLUMNS
from stratus.sources import http
from stratus.sources import lake as L
from stratus.sources.tables import LOCATIONS
from stratus.sources.versions import WHOLE, Versions, few_rows

#: What became of a run date: one row if it was loaded, else one per reason and its locations.
RUNS = "run_date string, status string, reason string, locations long"
LOADED, FAILED = "loaded", "failed"


class RunFailed(RuntimeError):
    """A run date cannot be loaded; silver and the models are as before. ``reasons`` counts locations."""

    def __init__(self, run_date: str, reasons: dict[str, int]) -> None:
        super().__init__(f"run {run_date} cannot be loaded: locations without a usable payload by reason: {reasons}")
        self.reasons = reasons


@dataclass(frozen=True)
class Lake:
    """Folders of one deployment, under ``root`` on shared storage.

    ``silver_root`` names a folder of silver rows to read instead of the lake's own, for jobs that
    don't change silver.
    """

    root: str
    silver_root: str | None = None

    @property
    def versions(self) -> Versions:
        """Silver (by run date) and other tables that jobs replace in parts."""
        return Versions(f"{self.root}/stored")

    def silver_sql(self, version: int | None = None) -> str:
        """SQL text of all silver rows, evaluated at each read."""
        return f"parquet.`{self.silver_root}`" if self.silver_root else self.versions.relation("silver", version)

    def silver(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        return spark.sql(f"SELECT {', '.join(SILVER_COLUMNS)} FROM {self.silver_sql(version)}")

    def write_silver(self, rows: DataFrame, gather: bool = True) -> str:
        """Store silver rows without putting them in force; returns their folder (see ``Versions.write``)."""
        if self.silver_root:
            raise ValueError(f"silver in {self.silver_root} is only read")
        return self.versions.write(L.typed_silver(rows), "silver", "ingested_at", gather)

    def replace_silver(self, rows: DataFrame, run_dates: Iterable[str] | None = None, gather: bool = True) -> int:
        """Replace silver's rows of ``run_dates``, by default those that ``rows`` has, and no others.

        A run date without new rows becomes empty. Returns the number of the new version. ``gather``
        is that of ``Versions.write``.
        """
        if run_dates is None:
            run_dates = [r[0] for r in rows.select("ingested_at").distinct().collect()]
        return self.versions.commit(rows.sparkSession, {"silver": (self.write_silver(rows, gather), run_dates)})

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def manifests(self) -> str:
        return f"{self.root}/manifests"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @staticmethod
    def fresh(spark: SparkSession, purpose: str) -> Lake:
        """A new, empty lake under the session's shared checkpoint folder."""
        return Lake(settings.new_work_dir(spark, purpose))


# ---------------------------------------------------------------------------------------------
# Model refresh


def write_months(spark: SparkSession, lake: Lake, coming: DataFrame | None = None, run_dates: Iterable[str] = ()) -> str:
    """Store the mart of the lake's silver as its table ``months``, ready to be committed; returns the folder.

    Its rows also count staging's NULLs, for the checks. If the lake has this table already, only
    months are computed anew in which a run date replaced since then had rows, or has them now. With
    ``coming``, these rows count in place of silver's rows of ``run_dates``; both must be committed together.
    Folders of the version that ``months`` was last built from must still be there.
    """
    store, changed = lake.versions, set(run_dates)
    version, now = store.newest(spark), store.parts(spark)
    silver = coming if coming is not None and not version else lake.silver(spark)
    if coming is not None and version:
        silver = silver.where(~F.col("ingested_at").isin(list(changed))).unionByName(coming)
    kept, built = None, None
    if ("months", WHOLE) in now:
        kept = store.read(spark, "months")
        built = kept.agg(F.max("silver_version")).first()[0]
    if built:
        then = store.parts(spark, built)
        changed |= {part for name, part in now.keys() | then.keys() if name == "silver" and now.get((name, part)) != then.get((name, part))}
        month = F.substring("weather_date", 1, 7)
        of_changed = lake.silver(spark, built).unionByName(silver).where(F.col("ingested_at").isin(list(changed)))
        touched = sorted(r[0] for r in of_changed.where("city_name is not null and weather_date is not null").select(month).distinct().collect())
        # The range is what lets the scan skip files; a month's days sort before the month with a tilde.
        silver = silver.where(F.col("weather_date").between(touched[0], f"{touched[-1]}~") & month.isin(touched)) if touched else silver.limit(0)
        kept = kept.where(~F.date_format("weather_month", "yyyy-MM").isin(touched)).drop("silver_version")
    months = mart_from_silver(silver, extra=staging_nulls())
    months = kept.unionByName(months) if built else months
    return store.write(months.withColumn("silver_version", F.lit(version + (coming is not None))), "months")


def refreshed_months(spark: SparkSession, lake: Lake) -> DataFrame:
    """The lake's table ``months`` (see :func:`write_months`), brought up to date with its silver."""
    lake.versions.commit(spark, {"months": (write_months(spark, lake), [WHOLE])})
    return lake.versions.read(spark, "months")


def publish_models(spark: SparkSession, lake: Lake, months: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish staging and enriched as catalog views over silver and replace the mart table.

    The mart is built from silver, or taken from ``months`` that are up to date with it. Returns
    (staging, enriched, mart) read by name.
    """
    st_layer, st_name = settings.STAGING_LAYER, settings.STAGING_VIEW
    en_layer, en_name = settings.INTERMEDIATE_LAYER, settings.ENRICHED_VIEW
    L.publish_view(spark, st_layer, st_name, views.staging_view_sql(lake.silver_sql()))
    L.publish_view(spark, en_layer, en_name, views.enriched_view_sql(L.qualified(st_layer, st_name)))
    mart = L.publish_table(
        mart_from_silver(lake.silver(spark)) if months is None else months.select(*MART_COLUMNS),
        settings.MART_LAYER,
        settings.MART_TABLE,
        lake.table(settings.MART_TABLE),
    )
    return spark.table(L.qualified(st_layer, st_name)), spark.table(L.qualified(en_layer, en_name)), mart


def published_mart(spark: SparkSession) -> DataFrame:
    return spark.table(L.qualified(settings.MART_LAYER, settings.MART_TABLE))


def refresh_models(spark: SparkSession, lake: Lake, registry: DataFrame, fail: bool = True) -> DataFrame:
    """Bring the three models up to date with all silver history, publish them and run the nine checks.

    Where the lake keeps silver itself, months that no run date has changed since the last refresh are not
    computed again, and the checks count what the months' rows hold.
    The report is written to the lake and returned read back. Tables are published even when
    a check fails; with ``fail`` the job then raises :class:`ChecksFailed` carrying the report.
    """
    if lake.silver_root:
        staging, _, mart = publish_models(spark, lake)
        report = check_report(staging, mart, registry.select("name"))
    else:
        months = refreshed_months(spark, lake)
        publish_models(spark, lake, months)
        report = check_report_of_months(months, registry.select("name"))
    report.coalesce(1).write.mode("overwrite").parquet(lake.reports)
    written = spark.read.parquet(lake.reports).select("model", "test", "column_name", "failures", "passed")
    if fail:
        bad = failed_rows(written)
        if bad:
            raise ChecksFailed(written, bad)
    return written


# ---------------------------------------------------------------------------------------------
# Daily ingest from recorded fetches


def run_payloads(responses: DataFrame, registry: DataFrame, run_dates: Iterable[str]) -> DataFrame:
    """Per in-scope (run_date, location): the payload, and why the run cannot use it, if so.

    One row per location the run should fetch (added by the date, not retired), whether or
    not it responded. ``problem`` is NULL for a usable payload, else ``no_response``,
    ``not_json``, ``no_daily``, ``short_array`` or ``bad_date`` (a day that is not a
    valid ``yyyy-MM-dd`` date, which would make typing the whole silver history fail).
    """
    dates = list(run_dates)
    payloads = B.select_fetched_payloads(responses.where(F.col("run_date").isin(dates)))
    each_date = F.explode(F.lit(dates).cast("array<string>")).alias("run_date")
    scope = registry.select(each_date, "location_id", "name", "added_on", "retired_on").where(B.in_scope(strict_date("run_date")))
    joined = scope.join(payloads, ["run_date", "location_id"], "left")
    problem = F.when(F.col("payload").isNull(), F.lit("no_response")).otherwise(with_parsed(parse("payload"), defect))
    return joined.select("run_date", "location_id", "name", "payload", problem.alias("problem"))


def loadable_dates(checked: DataFrame) -> tuple[list[str], list[str]]:
    """Split the checked run dates into (loaded, failed); one small row per date reaches the driver."""
    per_date = checked.groupBy("run_date").agg(F.count_if(F.col("problem").isNotNull()).alias("_bad")).collect()
    ok = sorted(r["run_date"] for r in per_date if r["_bad"] == 0)
    bad = sorted(r["run_date"] for r in per_date if r["_bad"] > 0)
    return ok, bad


def land_and_flatten(spark: SparkSession, lake: Lake, checked: DataFrame, run_dates: list[str]) -> DataFrame:
    """Tag, land and flatten the payloads of loadable ``run_dates``; replace their silver rows.

    Bronze is written first and everything after reads it back, so re-executing a stage never
    repeats a fetch. A run date whose documents hold no days ends up without silver rows. Returns
    the manifest of landed keys.
    """
    usable = checked.where(F.col("run_date").isin(run_dates))
    docs = usable.select(
        F.col("location_id").cast("long"),
        dated_key("run_date", json_leaf("name")).alias("object_key"),
        F.col("name").alias("city_name"),
        tag_city("payload", "name").alias("body"),
        "run_date",
    )
    L.write_bronze(docs, lake.bronze)
    landed = L.read_bronze(spark, lake.bronze).where(F.col("run_date").isin(run_dates))
    manifest = landed.select("run_date", "object_key", "location_id")
    manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(
        lake.manifests
    )
    rows = flatten_series(L.parse_documents(landed), F.col("run_date"), strict=True).select(*SILVER_COLUMNS)
    lake.replace_silver(rows, run_dates)
    return spark.read.parquet(lake.manifests).where(F.col("run_date").isin(run_dates))


def record_run(spark: SparkSession, lake: Lake, run_date: str, status: str, reasons: dict[str | None, int]) -> None:
    """Keep what became of a run date, in place of what an earlier attempt left."""
    rows = few_rows(spark, [(run_date, status, reason, n) for reason, n in reasons.items()], RUNS)
    lake.versions.replace(rows, "runs", "run_date", [run_date])


def load_run(spark: SparkSession, lake: Lake, checked: DataFrame, registry: DataFrame, run_date: str, fail: bool) -> DataFrame:
    """Load one run date from checked payloads, if every location in scope has a usable one.

    Otherwise silver and the models stay as they are, and :class:`RunFailed` tells why. The outcome
    is recorded either way.
    """
    counts = {r["problem"]: r["count"] for r in checked.groupBy("problem").count().collect()}
    reasons = {problem: n for problem, n in counts.items() if problem}
    if reasons or not counts:
        reasons = reasons or {"no_locations": 0}
        record_run(spark, lake, run_date, FAILED, reasons)
        raise RunFailed(run_date, reasons)
    land_and_flatten(spark, lake, checked, [run_date])
    record_run(spark, lake, run_date, LOADED, counts)
    return refresh_models(spark, lake, registry, fail=fail)


def daily_ingest_run(
    spark: SparkSession, lake: Lake, responses: DataFrame, registry: DataFrame, run_date: str, fail: bool = True
) -> DataFrame:
    """The whole load for one run date from recorded fetches; safe to repeat.

    Fails before writing anything when an in-scope location has no usable payload. Otherwise
    lands bronze, writes the manifest, replaces silver for the date, republishes the models
    and returns the check report (raising afterwards on a failed check when ``fail``).
    """
    return load_run(spark, lake, run_payloads(responses, registry, [run_date]), registry, run_date, fail)


def default_registry(spark: SparkSession) -> DataFrame:
    """The locations that are fetched, and accepted by the checks, when no registry is given."""
    added = datetime.date(1970, 1, 1)
    rows = [(i, name, lat, lon, None, None, added, None) for i, (name, lat, lon) in enumerate(settings.DEFAULT_LOCATIONS, 1)]
    return spark.createDataFrame(rows, LOCATIONS)


def live_daily_load(
    spark: SparkSession,
    lake: Lake,
    run_date: str,
    registry: DataFrame | None = None,
    fetch: Callable[[DataFrame], DataFrame] = http.fetch_all,
    fail: bool = True,
) -> DataFrame:
    """Fetch, land and load one run date for every location in scope; returns the check report.

    ``fetch`` turns requests (location_id, name, url) into one row per location with its payload, or
    with an error after all retries; :func:`stratus.sources.http.fetch_all` asks the weather API.
    Answers are stored before they are looked at, so nothing is asked for twice. If a location has no
    usable payload, :class:`RunFailed` is raised with the reasons, and silver and the models stay as
    they are. Loading a date again replaces it.
    """
    registry = default_registry(spark) if registry is None else registry
    settings.checkpoint_root(spark)
    scope = registry.where(B.in_scope(F.lit(run_date).cast("date")))
    fetched = fetch(B.request_urls(scope)).select("location_id", "payload", "error").checkpoint()
    unusable = F.when(F.col("payload").isNull(), F.coalesce("error", F.lit("no_response"))).otherwise(with_parsed(parse("payload"), defect))
    checked = scope.join(fetched, "location_id", "left").select(
        F.lit(run_date).alias("run_date"), "location_id", "name", "payload", unusable.alias("problem")
    )
    return load_run(spark, lake, checked, registry, run_date, fail)


def flatten_documents(spark: SparkSession, lake: Lake, docs: DataFrame, also: dict[str, str] | None = None) -> None:
    """Replace silver and the quarantine for the run dates of ``docs``, one document per location each.

    Every body is parsed once: the judged documents are stored, and both outputs are made from them.
    A run date whose documents are all bad has no silver rows afterwards, and one whose documents are
    all good nothing in quarantine. ``also`` names folders of other tables to put in force with them.
    """
    store, run_date = lake.versions, "run_date"
    judged = store.stored(spark, "judged", store.write(B.judged_documents(docs), "judged", run_date))
    dates = [r.run_date for r in judged.select("run_date").distinct().collect()]
    folders = {
        "silver": lake.write_silver(B.flatten_judged(judged)),
        "quarantine": store.write(B.quarantined(judged), "quarantine", run_date),
        **(also or {}),
    }
    store.commit(spark, {table: (folder, dates) for table, folder in folders.items()})


def replay_history(spark: SparkSession, lake: Lake, responses: DataFrame) -> None:
    """Rebuild silver and the quarantine of every run date in ``responses`` from its latest documents."""
    flatten_documents(spark, lake, B.latest_documents(responses))


def backfill_run_range(
    spark: SparkSession, lake: Lake, responses: DataFrame, registry: DataFrame, first: str, last: str
) -> DataFrame:
    """Reprocess every run date in [first, last] that has responses, then refresh the models once.

    Loadable dates are landed and flattened together in one write, which replaces exactly their
    silver partitions; failed dates keep their old rows. Output per date: status and the
    silver rows it holds afterwards.
    """
    in_range = responses.where((F.col("run_date") >= F.lit(first)) & (F.col("run_date") <= F.lit(last)))
    dates = sorted(r["run_date"] for r in in_range.select("run_date").distinct().collect())
    status = spark.createDataFrame([(d,) for d in dates], "run_date string")
    if dates:
        checked = run_payloads(in_range, registry, dates)
        loaded, failed = loadable_dates(checked)
        if loaded:
            land_and_flatten(spark, lake, checked, loaded)
        refresh_models(spark, lake, registry, fail=False)
    else:
        loaded, failed = [], []
    counts = (
        lake.silver(spark)
        .where(F.col("ingested_at").isin(dates))
        .groupBy(F.col("ingested_at").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("silver_rows"))
    )
    return status.join(counts, "run_date", "left").select(
        "run_date",
        F.when(F.col("run_date").isin(loaded), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
    )


def catch_up_run_dates(
    spark: SparkSession, lake: Lake, responses: DataFrame, registry: DataFrame, run_dates: Iterable[str]
) -> tuple[DataFrame, list[str]]:
    """Load a backlog one date after another, each as a daily run; returns (final mart, failed dates).

    Dates run in ascending order whatever order they are given in; a failed date leaves its
    silver unchanged and the loop goes on. All payloads are judged in one pass first. The models
    are refreshed after each date, and from this lake's silver as it is if no date can load.
    """
    dates = sorted(set(run_dates))
    loaded, _ = loadable_dates(run_payloads(responses, registry, dates))
    for d in loaded:
        land_and_flatten(spark, lake, run_payloads(responses, registry, [d]), [d])
        refresh_models(spark, lake, registry, fail=False)
    failed = [d for d in dates if d not in loaded]
    if not loaded:
        refresh_models(spark, lake, registry, fail=False)
    return published_mart(spark), failed


# ---------------------------------------------------------------------------------------------
# Incremental upkeep of stored models


def staging_as_of(silver: DataFrame, cutoff: str) -> DataFrame:
    """Staging as it stood after run date ``cutoff``: later ingestions have no effect.

    The cutoff compares ISO strings on the stored column, so it is pushed into the scan and,
    on a partitioned silver folder, prunes later run dates entirely.
    """
    return stage_observations(silver.where(F.col("ingested_at") <= F.lit(cutoff)))


def _touched_months(rows: DataFrame) -> DataFrame:
    """Distinct (city_name, weather_month) holding a keyed row of ``rows``."""
    return (
        rows.where(F.col("city_name").isNotNull() & F.col("weather_date").isNotNull())
        .select("city_name", month_start(strict_date("weather_date")).alias("weather_month"))
        .distinct()
    )


def _month_list(touched: DataFrame) -> list:
    """The distinct months of a set of city-months (a few per run; bounded by the history's months)."""
    return sorted(r[0] for r in touched.select("weather_month").distinct().collect())


def _within(silver: DataFrame, months: DataFrame) -> DataFrame:
    """Silver rows of the given city-months (a semi-join, so each silver row appears at most once).

    The months' overall date range is applied first as a string range on the stored
    weather_date, which the Parquet scan uses to skip row groups; the semi-join with the
    (small) set of city-months then keeps exactly the touched ones.
    """
    listed = _month_list(months)
    if not listed:
        return silver.limit(0)
    first = listed[0].isoformat()
    after = (listed[-1].replace(day=28) + datetime.timedelta(days=4)).replace(day=1).isoformat()
    ranged = silver.where((F.col("weather_date") >= F.lit(first)) & (F.col("weather_date") < F.lit(after)))
    keyed = ranged.withColumn("_month", month_start(strict_date("weather_date")))
    return keyed.join(
        months.select(F.col("city_name").alias("_c"), F.col("weather_month").alias("_m")),
        (F.col("city_name") == F.col("_c")) & (F.col("_month") == F.col("_m")),
        "left_semi",
    ).select(*SILVER_COLUMNS)


def replace_month_partitions(spark: SparkSession, table_path: str, replacement: DataFrame, columns: list[str]) -> None:
    """Rewrite only the month partitions that ``replacement`` covers, from a checkpointed copy.

    The new content of each touched month is computed from the stored table and cut from its
    lineage (reliable checkpoint on shared storage) before the same folder is overwritten.
    """
    settings.checkpoint_root(spark)
    frozen = replacement.select(*columns, F.col("weather_month").alias("_partition_month")).checkpoint()
    frozen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_partition_month").parquet(
        table_path
    )


def store_partitioned(df: DataFrame, table_path: str, month: str) -> None:
    """Store ``df`` partitioned by a month column (kept as ``_partition_month``)."""
    df.withColumn("_partition_month", F.col(month)).write.mode("overwrite").partitionBy("_partition_month").parquet(
        table_path
    )


def read_partitioned(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path).select(*columns)


def incremental_monthly_summary(spark: SparkSession, lake: Lake, silver: DataFrame, run_date: str) -> DataFrame:
    """Update a stored mart after run ``run_date`` by recomputing only the city-months it touched.

    The stored mart starts as the mart of runs before the date. Only month partitions that
    hold a touched city-month are rewritten; in them, untouched cities keep their stored rows.
    """
    path = lake.table("mart_incremental")
    before = silver.where(F.col("ingested_at") < F.lit(run_date))
    store_partitioned(mart_from_silver(before), path, "weather_month")
    new_rows = silver.where(F.col("ingested_at") == F.lit(run_date))
    touched = _touched_months(new_rows)
    upto = silver.where(F.col("ingested_at") <= F.lit(run_date))
    recomputed = mart_from_silver(_within(upto, touched))
    months = _month_list(touched)
    stored = spark.read.parquet(path).where(F.col("_partition_month").isin(months)).select(*MART_COLUMNS)
    kept = stored.join(touched, MART_KEYS, "left_anti")
    replace_month_partitions(spark, path, kept.unionByName(recomputed), MART_COLUMNS)
    return read_partitioned(spark, path, MART_COLUMNS)


def merge_silver_run_into_staging(spark: SparkSession, lake: Lake, silver: DataFrame, run_date: str) -> DataFrame:
    """Upsert one run's silver rows into a stored staging table, keeping the latest version per city-day.

    Staging is stored partitioned by month. The run's rows are staged, unioned with the
    stored rows of the months they touch, and the latest version per key wins by the staging
    rule; only those months are rewritten, so merging the same run twice changes nothing.
    """
    path = lake.table("staging_merged")
    store_partitioned(
        stage_observations(silver.where(F.col("ingested_at") < F.lit(run_date))).withColumn(
            "weather_month", month_start("weather_date")
        ),
        path,
        "weather_month",
    )
    merge_run(spark, path, silver.where(F.col("ingested_at") == F.lit(run_date)))
    return read_partitioned(spark, path, STAGING_COLUMNS)


def merge_run(spark: SparkSession, staging_path: str, run_rows: DataFrame) -> None:
    """Merge silver rows into the month-partitioned staging table at ``staging_path``."""
    incoming = stage_observations(run_rows).withColumn("weather_month", month_start("weather_date"))
    months = _month_list(incoming)
    stored = (
        spark.read.parquet(staging_path)
        .where(F.col("_partition_month").isin(months))
        .select(*STAGING_COLUMNS, F.col("_partition_month").alias("weather_month"))
    )
    merged = keep_latest(stored.unionByName(incoming)).select(*STAGING_COLUMNS, "weather_month")
    replace_month_partitions(spark, staging_path, merged, [*STAGING_COLUMNS, "weather_month"])


def mart_revision_diff(silver: DataFrame, cutoff: str) -> DataFrame:
    """Mart values that runs after ``cutoff`` changed: old (runs up to the cutoff) against new (all).

    Only city-months holding a row ingested after the cutoff can differ, so both marts are
    computed over those city-months alone. They are joined by city and month, and only metrics that
    differ become rows; a city-month missing on one side shows NULLs there.
    """
    later = silver.where(F.col("ingested_at") > F.lit(cutoff))
    touched = _touched_months(later)
    scope = _within(silver, touched)
    old = monthly_city_summary(enrich_observations(stage_observations(scope.where(F.col("ingested_at") <= F.lit(cutoff)))))
    new = monthly_city_summary(enrich_observations(stage_observations(scope)))

    sides = [df.select(*MART_KEYS, F.struct(*[F.col(m).cast("double").alias(m) for m in MART_METRICS]).alias(name)) for df, name in ((old, "_old"), (new, "_new"))]
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_old.{m}").alias("old_value"), F.col(f"_new.{m}").alias("new_value")) for m in MART_METRICS])
    changed = F.filter(values, lambda v: ~v.old_value.eqNullSafe(v.new_value))
    return sides[0].join(sides[1], MART_KEYS, "full_outer").select(*MART_KEYS, F.inline(changed))
