"""Polling the flow-segment API for a table of points, on the executors.

``fetch_flow`` sends one request per configured point and returns one row
per request: ``point, status, body, fetched_at``. Points are spread over
``partitions`` tasks, which also bounds how many requests run at once. A
request that fails in transport gives a row with NULL status and body
instead of failing the job, and the API key never appears in a column, a
plan or an error message: it travels inside the task closure only.

``live_collect`` runs the poll on a cadence: a ``rate`` stream ticks, and
each micro-batch polls every configured point, appends the answers to the
response log and publishes the accepted readings.

Requests have side effects and a retried task repeats them, so the answers
are written to the log once per micro-batch before anything else reads them.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans import points as point_plans
from roadpulse.plans import responses as response_plans
from roadpulse.schemas import RESPONSE_SCHEMA
from roadpulse.sources.topic import KafkaTopic

CONNECT_TIMEOUT = 10.0
READ_TIMEOUT = 30.0
POLL_EVERY = "10 seconds"

# A transport takes (url, params, timeout) and returns (status, body); it
# raises on a transport failure.
Transport = Callable[[str, dict, float], tuple[int, str]]


class _Connecting:
    """Gives up connecting after ``CONNECT_TIMEOUT``; the request's own timeout is for reading."""

    def connect(self) -> None:
        reading, self.timeout = self.timeout, CONNECT_TIMEOUT
        super().connect()
        self.sock.settimeout(reading)


class _Http(_Connecting, http.client.HTTPConnection):
    pass


class _Https(_Connecting, http.client.HTTPSConnection):
    pass


class _HttpHandler(urllib.request.HTTPHandler):
    def http_open(self, request):
        return self.do_open(_Http, request)


class _HttpsHandler(urllib.request.HTTPSHandler):
    def https_open(self, request):
        return self.do_open(_Https, request)


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET with the standard library; an HTTP error status is an answer, not a failure."""
    opener = urllib.request.build_opener(_HttpHandler, _HttpsHandler)
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with opener.open(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetcher(api_key: str, transport: Transport, url: str, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for point in batch["point"]:
                params = {"key": api_key, "point": point, "unit": "mph"}
                try:
                    status, body = transport(url, params, timeout)
                except Exception:
                    # The exception text may carry the URL and with it the key.
                    status, body = None, None
                out.append((point, status, body, dt.datetime.now(dt.timezone.utc)))
            frame = pd.DataFrame(out, columns=["point", "status", "body", "fetched_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return fetch


def fetch_flow(
    configured: DataFrame,
    url: str,
    api_key: str,
    transport: Transport = http_transport,
    partitions: int = 8,
    timeout: float = READ_TIMEOUT,
) -> DataFrame:
    """One request to the flow-segment endpoint ``url`` per configured point, in ``partitions`` tasks.

    Each request passes the key, the point and ``unit=mph`` as parameters.
    """
    spread = configured.select("point").repartition(partitions)
    return spread.mapInPandas(_fetcher(api_key, transport, url, timeout), RESPONSE_SCHEMA)


def live_collect(
    spark: SparkSession,
    points: DataFrame,
    url: str,
    api_key: str,
    response_log: str,
    outcomes: str,
    topic: KafkaTopic,
    checkpoint: str,
    transport: Transport = http_transport,
    every: str = POLL_EVERY,
    partitions: int = 8,
    publish: Callable[[DataFrame, KafkaTopic], None] = response_plans.publish_messages,
):
    """Poll every configured point each ``every`` and publish accepted readings to the topic.

    Raw answers go to ``response_log``; accepted and rejected ones, apart, to ``outcomes``.
    ``publish`` receives each batch's messages (``point, value, fetched_at``);
    by default they go to Kafka keyed by point.
    """
    configured = point_plans.configured_points(points).select("point")

    def poll(_tick: DataFrame, batch_id: int) -> None:
        answers = fetch_flow(configured, url, api_key, transport, partitions)
        path = f"{response_log.rstrip('/')}/batch={batch_id}"
        answers.write.mode("overwrite").parquet(path)
        logged = spark.read.schema(RESPONSE_SCHEMA).parquet(path)
        response_plans.collect(spark, logged, f"{outcomes.rstrip('/')}/batch={batch_id}", topic, publish)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.lit(1).alias("t"))
    return (
        ticks.writeStream.foreachBatch(poll)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )
