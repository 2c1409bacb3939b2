"""Answering forecast requests from a record of earlier answers instead of the network.

The record takes the place of :func:`stratus.sources.http.fetch_all` where a day is loaded again
after the fact, with the same rules for retries, late answers and bad bodies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.payloads import as_object, parse
from stratus.sources.http import LATE, NOT_JSON


def recorded_fetch(answers: DataFrame, timeout: float = 30.0, retries: int = 3) -> Callable[[DataFrame], DataFrame]:
    """A fetcher that replays one run date's ``answers``, with the output of ``http.fetch_all``.

    ``answers`` has location_id, attempt, answer_id, seconds, http_status and body. The successive
    tries of a location get its answers by attempt, then answer_id; the first with status 200, a
    JSON object as body and no more than ``timeout`` seconds is its payload. Locations without such
    an answer among the first ``retries + 1`` get none, and the last answer's fault as ``error``.
    """
    order = Window.partitionBy("location_id").orderBy("attempt", "answer_id")
    fault = (
        F.when(F.col("http_status") != 200, F.format_string("http %d", "http_status"))
        .when(F.col("seconds") > timeout, LATE)
        .when(as_object(parse("body")).isNull(), NOT_JSON)
    )
    tries = answers.withColumn("_try", F.row_number().over(order)).where(F.col("_try") <= retries + 1)
    tries = tries.select("location_id", "_try", "http_status", "body", fault.alias("_fault"))
    good = F.when(F.col("_fault").isNull(), F.col("_try"))
    outcome = tries.groupBy("location_id").agg(
        F.coalesce(F.min_by("http_status", good), F.max_by("http_status", "_try")).alias("http_status"),
        F.coalesce(F.min(good), F.max("_try")).alias("attempts"),
        F.min_by("body", good).alias("payload"),
        F.when(F.min(good).isNull(), F.max_by("_fault", "_try")).alias("error"),
    )

    def fetch(requests: DataFrame) -> DataFrame:
        return requests.select("location_id", "name", "url").join(outcome, "location_id", "left")

    return fetch
