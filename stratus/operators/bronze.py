"""Operators over recorded fetches and bronze documents.

Responses are keyed by (location_id, run_date); every operator here aggregates on that key or
on run_date, or joins the location registry (one row per location) on location_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import settings
from stratus.functions.columns import dated_key, json_leaf, plain_number, slug, utc_date
from stratus.functions.payloads import as_object, city_tag, defect, judged_document, parse, tag_city, typed_document, with_parsed
from stratus.operators.flatten import flatten_series
from stratus.schemas import SILVER_COLUMNS

OK, FAILED = "ok", "failed"


def in_scope(run_date: Column) -> Column:
    """Registry rows a run on ``run_date`` (a DATE) should fetch: added by then, not yet retired."""
    return (F.col("added_on") <= run_date) & (F.col("retired_on").isNull() | (F.col("retired_on") >= run_date))


def request_urls(locations: DataFrame, template: str = settings.FORECAST_URL_TEMPLATE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One request URL per location; coordinates in their shortest round-trip decimal form.

    Other columns of ``locations`` named in ``keep`` stay too.
    """
    lat_text, lon_text = plain_number("lat"), plain_number("lon")
    url = F.replace(F.replace(F.lit(template), F.lit("{lat}"), lat_text), F.lit("{lon}"), lon_text)
    return locations.select("location_id", "name", "lat", "lon", *keep, url.alias("url"))


def location_slugs(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", "name", slug("name").alias("slug"))


def slug_collisions(locations: DataFrame) -> DataFrame:
    """Slugs shared by more than one location, so their landed documents would share a key."""
    return (
        location_slugs(locations)
        .groupBy("slug")
        .agg(F.count_distinct("location_id").alias("locations"), F.count_distinct("name").alias("distinct_names"))
        .where(F.col("locations") > 1)
    )


def dated_object_keys(responses: DataFrame, locations: DataFrame, leaf: str | None = None) -> DataFrame:
    """Object key of each response from its run date and its location's slug, and whether it matches.

    ``leaf`` replaces ``<slug>.json`` (for example ``weather_data.parquet`` for a run's silver key).
    The registry side of the join has one row per location and is small next to the responses;
    Spark broadcasts it when its measured size is under the broadcast threshold.
    """
    names = locations.select("location_id", "name")
    joined = responses.select("response_id", "location_id", "run_date", "object_key").join(
        names, "location_id", "left"
    )
    leaf_col = F.lit(leaf) if leaf is not None else json_leaf("name")
    key = dated_key("run_date", leaf_col)
    return joined.select(
        "response_id",
        key.alias("object_key"),
        F.coalesce(key == F.col("object_key"), F.lit(False)).alias("matches"),
    )


def select_fetched_payloads(responses: DataFrame) -> DataFrame:
    """Per (location_id, run_date): attempts, ok or failed, and the payload handed on.

    The payload is the body of the latest-fetched status-200 response (ties: greatest
    response_id). ``max_by`` over a (fetched_at, response_id) struct picks it inside the same
    aggregation that counts attempts, so bodies travel once, combined map-side.
    """
    ok = F.col("http_status") == F.lit(200)
    order = F.when(ok, F.struct("fetched_at", "response_id"))
    return responses.groupBy("location_id", "run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.when(F.max(ok.cast("int")) == 1, F.lit(OK)).otherwise(F.lit(FAILED)).alias("status"),
        F.max_by(F.when(ok, F.col("body")), order).alias("payload"),
    )


def latest_documents(responses: DataFrame) -> DataFrame:
    """Status-200 responses, the latest-fetched per (location_id, run_date): what counts as bronze."""
    ok = responses.where(F.col("http_status") == F.lit(200))
    best = F.max_by(F.struct("response_id", "body", "object_key"), F.struct("fetched_at", "response_id"))
    return (
        ok.groupBy("location_id", "run_date")
        .agg(best.alias("_best"))
        .select("location_id", "run_date", "_best.response_id", "_best.body", "_best.object_key")
    )


def quarantine_reasons(responses: DataFrame) -> DataFrame:
    """Every status-200 response whose body cannot become silver rows, with the first reason."""
    reason = with_parsed(parse("body"), defect)
    return (
        responses.where(F.col("http_status") == F.lit(200))
        .select("response_id", "location_id", "run_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def fetch_attempt_summary(responses: DataFrame) -> DataFrame:
    """Per run date: locations, failed and retried locations, failed attempts, late responses.

    Two aggregations: per (run_date, location) first, combined map-side, then per run date.
    """
    late = utc_date("fetched_at") > F.date_add(F.to_date("run_date"), 1)
    per_location = responses.groupBy("run_date", "location_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("http_status") == F.lit(200)).alias("_ok"),
        F.count_if(F.col("http_status") != F.lit(200)).alias("_failed"),
        F.count_if(late).alias("_late"),
    )
    return per_location.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count_if(F.col("_ok") == 0).alias("failed_locations"),
        F.count_if(F.col("_n") > 1).alias("retried_locations"),
        F.sum("_failed").cast("long").alias("failed_attempts"),
        F.sum("_late").cast("long").alias("late_responses"),
    )


def in_scope_counts(run_dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run date (a column ``run_date`` of ISO text), how many registered locations are in scope.

    A sweep instead of a range join: every location adds one from its ``added_on`` and removes
    one the day after ``retired_on``. The changes are summed per day (one row per distinct day,
    combined map-side), and a running total over those days, which number a few thousand over
    decades, gives the count on each run date.
    """
    changes = (
        locations.select(F.col("added_on").alias("_day"), F.lit(1).alias("_delta"))
        .unionByName(
            locations.where(F.col("retired_on").isNotNull()).select(
                F.date_add("retired_on", 1).alias("_day"), F.lit(-1).alias("_delta")
            )
        )
        .groupBy("_day")
        .agg(F.sum("_delta").alias("_delta"))
    )
    days = run_dates.select("run_date", F.to_date("run_date").alias("_day")).distinct()
    timeline = changes.unionByName(days.select("_day", F.lit(0).alias("_delta"))).groupBy("_day").agg(
        F.sum("_delta").alias("_delta")
    )
    running = timeline.withColumn(
        "in_scope",
        F.sum("_delta").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return days.join(running, "_day").select("run_date", F.col("in_scope").cast("long"))


def registry_fetch_coverage(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run date: in-scope locations, those that responded or succeeded, and unexpected ones.

    Responses collapse to one row per (run_date, location) first; the registry is then joined
    on location_id (an equi-join; the registry has one row per location) to tell in-scope
    responders from unexpected ones. In-scope totals come from :func:`in_scope_counts`.
    """
    per_location = responses.groupBy("run_date", "location_id").agg(
        F.max((F.col("http_status") == F.lit(200)).cast("int")).alias("_ok")
    )
    reg = locations.select("location_id", "added_on", "retired_on")
    flagged = per_location.join(reg, "location_id", "left").withColumn(
        "_in", F.coalesce(in_scope(F.to_date("run_date")), F.lit(False))
    )
    responded = flagged.groupBy("run_date").agg(
        F.count_if(F.col("_in")).alias("responded"),
        F.count_if(F.col("_in") & (F.col("_ok") == 1)).alias("succeeded"),
        F.count_if(~F.col("_in")).alias("unexpected"),
    )
    scope = in_scope_counts(per_location.select("run_date"), locations)
    return responded.join(scope, "run_date", "left").select(
        "run_date",
        F.coalesce("in_scope", F.lit(0)).cast("long").alias("in_scope"),
        F.col("responded").cast("long"),
        F.col("succeeded").cast("long"),
        F.col("unexpected").cast("long"),
    )


def interrupted_runs(responses: DataFrame, manifests: DataFrame) -> DataFrame:
    """Run dates whose manifests do not list every key fetched with status 200.

    Expected keys are distinct per (run_date, key); listed keys are the exploded manifest
    arrays, distinct per (run_date, key). A left join on both columns finds what is missing.
    """
    expected = (
        responses.where(F.col("http_status") == F.lit(200)).select("run_date", "object_key").distinct()
    )
    listed = manifests.select("run_date", F.explode("object_keys").alias("object_key")).distinct()
    listed_counts = listed.groupBy("run_date").agg(F.count(F.lit(1)).alias("listed_keys"))
    has_manifest = manifests.select("run_date").distinct().withColumn("has_manifest", F.lit(True))
    missing = (
        expected.join(listed.withColumn("_listed", F.lit(True)), ["run_date", "object_key"], "left")
        .groupBy("run_date")
        .agg(F.count_if(F.col("_listed").isNull()).alias("missing_keys"))
        .where(F.col("missing_keys") > 0)
    )
    return (
        missing.join(listed_counts, "run_date", "left")
        .join(has_manifest, "run_date", "left")
        .select(
            "run_date",
            "missing_keys",
            F.coalesce("listed_keys", F.lit(0)).cast("long").alias("listed_keys"),
            F.coalesce("has_manifest", F.lit(False)).alias("has_manifest"),
        )
    )


def tagged_payloads(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Ok payloads that are JSON objects, joined to their location and tagged with its name."""
    ok = payloads.where(F.col("status") == F.lit(OK)).where(as_object(parse("payload")).isNotNull())
    return ok.join(locations.select("location_id", "name"), "location_id").select(
        "location_id", "run_date", "name", "payload", tag_city("payload", "name").alias("tagged")
    )


def tag_summary(tagged: DataFrame) -> DataFrame:
    """What tagging did to each payload: the new tag, the sorted keys, whether other fields stayed.

    Fields compare as parsed JSON values, so ``12`` equals ``12.0``.
    """
    before = as_object(parse("payload"))
    after = as_object(parse("tagged"))
    keys_after = F.array_sort(F.map_keys(after))
    others = F.filter(F.map_keys(before), lambda k: k != F.lit("city_name"))

    def same(k):
        a = F.to_json(F.element_at(before, k))
        b = F.to_json(F.element_at(after, k))
        return a.eqNullSafe(b)

    kept = F.forall(others, same) & (F.size(keys_after) == F.size(others) + F.lit(1))
    return tagged.select(
        "location_id",
        "run_date",
        city_tag(parse("tagged")).alias("city_name"),
        keys_after.alias("field_names"),
        kept.alias("fields_kept"),
    )


def parsed_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Typed bronze columns of each document, keeping the other columns of ``docs``."""
    return docs.withColumn("_doc", parse(body)).select(*docs.columns, *typed_document(F.col("_doc")))


def judged_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the typed bronze columns and ``reason`` in place of ``body``.

    ``reason`` says why a document can't become silver rows, and is NULL if it can. Every body is
    parsed once: as the output of a generator, the columns aren't computed again by later filters.
    """
    others = [c for c in docs.columns if c != "body"]
    return docs.select(*others, F.inline(F.array(judged_document("body"))))


def flatten_judged(judged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of the good ones among judged documents, with ingested_at = run_date.

    ``keep`` names columns of the documents to keep in front, such as location_id.
    """
    return flatten_series(judged.where(F.col("reason").isNull()), F.col("run_date"), strict=False, keep=keep)


def quarantined(judged: DataFrame) -> DataFrame:
    """The bad ones among judged documents: response_id, location_id, run_date and the reason."""
    return judged.where(F.col("reason").isNotNull()).select("response_id", "location_id", "run_date", "reason")


def flatten_good_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into silver rows and a quarantine of (response_id, location_id, run_date, reason)."""
    judged = judged_documents(docs)
    return flatten_judged(judged), quarantined(judged)
