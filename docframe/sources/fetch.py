"""Fetch JSON documents from endpoint URLs on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "endpoint_id bigint, url string, fetched_at timestamp, status int, body string, error string"


def _fetcher(timeout: float):
    # A closure, so executors need only the standard library, not this package.
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime as dt
        import urllib.request

        for pdf in batches:
            out = []
            for endpoint_id, url in zip(pdf["endpoint_id"], pdf["url"]):
                started = dt.datetime.now(dt.timezone.utc)
                status, body, error = None, None, None
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        status = getattr(resp, "status", None) or 200
                        body = resp.read().decode("utf-8", errors="replace")
                except Exception as e:  # the failure is stored with the row
                    error = f"{type(e).__name__}: {e}"
                out.append((endpoint_id, url, started, status, body, error))
            yield pd.DataFrame(out, columns=["endpoint_id", "url", "fetched_at", "status", "body", "error"])

    return fetch


def fetch_payloads(endpoints: DataFrame, timeout: float = 30.0, parallelism: int | None = None) -> DataFrame:
    """One row per endpoint with its response body, or the error that prevented it.

    Each fetch is a side effect that Spark may repeat on retry, so callers store the
    result before using it. ``payload_id`` is a digest of endpoint and fetch time.
    """
    spark = endpoints.sparkSession
    width = parallelism or spark.sparkContext.defaultParallelism
    spread = endpoints.select("endpoint_id", "url").repartition(width, "endpoint_id")
    fetched = spread.mapInPandas(_fetcher(timeout), FETCH_SCHEMA)
    return fetched.withColumn("payload_id", F.xxhash64("endpoint_id", "url", "fetched_at")).select(
        "payload_id", "endpoint_id", "url", "fetched_at", "status", "body", "error"
    )
