"""Fetching forecasts over HTTP on executors, with a per-request timeout and retries.

Requests are spread over partitions and fetched with ``mapInPandas``: each task fetches its
share of locations, so many executors fetch at once. The transport is a plain function
``(url, timeout) -> (status, body)``; the default uses the standard library, and tests pass
their own. Fetching has side effects, so a job lands the result (bronze) before anything
else reads it: a re-executed stage never fetches twice into the same run.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Transport = Callable[[str, float], tuple[int, str]]

#: Why an answer with status 200 is turned down.
LATE, NOT_JSON = "late", "not_json"

FETCHED = "location_id long, name string, url string, http_status int, attempts int, payload string, error string"


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; returns (status, body text)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def is_json_object(body: str) -> bool:
    try:
        return isinstance(json.loads(body), dict)
    except (TypeError, ValueError):
        return False


def fetch_with_retries(
    url: str, transport: Transport, timeout: float, retries: int, backoff_s: float
) -> tuple[int, int, str | None, str | None]:
    """(status, attempts, payload, error): retries on errors, other statuses than 200, late and bad answers.

    An answer is good if it is there within ``timeout`` seconds and its body is a JSON object. The
    clock runs over the whole answer, while a transport's own timeout may only limit each wait for it.
    """
    status, error = 0, None
    for attempt in range(1, retries + 2):
        try:
            started = time.monotonic()
            status, body = transport(url, timeout)
            if status != 200:
                error = f"http {status}"
            elif time.monotonic() - started > timeout:
                error = LATE
            elif not is_json_object(body):
                error = NOT_JSON
            else:
                return status, attempt, body, None
        except Exception as exc:  # a failed attempt of any kind is retried
            error = f"{type(exc).__name__}: {exc}"
        if attempt <= retries and backoff_s > 0:
            time.sleep(backoff_s)
    return status, retries + 1, None, error


def fetch_all(
    requests: DataFrame,
    transport: Transport | None = None,
    timeout: float = 30.0,
    retries: int = 3,
    backoff_s: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every request URL in parallel; one row per location with status, attempts and payload.

    ``requests`` has location_id, name and url. The rows are repartitioned so each task
    holds a bounded number of requests.
    """
    send = transport or urllib_transport
    # Ship this module's code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = partitions or max(1, requests.sparkSession.sparkContext.defaultParallelism)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [fetch_with_retries(u, send, timeout, retries, backoff_s) for u in batch["url"]]
            yield pd.DataFrame(
                {
                    "location_id": batch["location_id"].astype("int64"),
                    "name": batch["name"],
                    "url": batch["url"],
                    "http_status": [o[0] for o in out],
                    "attempts": [o[1] for o in out],
                    "payload": [o[2] for o in out],
                    "error": [o[3] for o in out],
                }
            )

    return requests.select("location_id", "name", "url").repartition(n, "location_id").mapInPandas(fetch, FETCHED)
