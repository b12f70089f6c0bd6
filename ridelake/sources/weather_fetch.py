"""Fetching hourly weather from the public archive service for a table of requests.

Requests are rows (station, point, date window, time zone).  Windows already
held by a usable archived response are served from the archive with a join;
only the rest go to the service, from ``mapInPandas`` tasks whose number
bounds the concurrent requests.  The transport is a plain function, so tests
and offline runs can replace it.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.weather_archive import classify_payloads

# Public hourly weather archive endpoint and the request settings the load uses.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
HOURLY_VARS = "temperature_2m,precipitation"
DEFAULT_TIMEZONE = "America/Argentina/Buenos_Aires"
TIMEOUT_SECONDS = 10

REQUEST_COLUMNS = ("station_id", "latitude", "longitude", "start_date", "end_date", "timezone")
RESPONSE_SCHEMA = (
    "station_id bigint, latitude double, longitude double, start_date string, end_date string, "
    "timezone string, source string, fetched_at timestamp_ntz, http_status int, body string, error string"
)

Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns (status, body) and raises on network errors."""
    full = url + "?" + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def request_params(row) -> dict:
    """Query parameters of one archive request."""
    return {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "start_date": row["start_date"],
        "end_date": row["end_date"],
        "hourly": HOURLY_VARS,
        "timezone": row["timezone"] or DEFAULT_TIMEZONE,
    }


def _fetcher(transport: Transport, url: str, timeout: float):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                status, body, error = None, None, None
                try:
                    status, body = transport(url, request_params(row), timeout)
                    if status != 200:
                        error = f"http {status}"
                except (OSError, ValueError, http.client.HTTPException) as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append(
                    {**{c: row[c] for c in REQUEST_COLUMNS}, "source": "api",
                     "fetched_at": dt.datetime.now().replace(microsecond=0),
                     "http_status": status, "body": body if status == 200 else None, "error": error}
                )
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])

    return run


def monthly_requests(stations: DataFrame, first_month, last_month) -> DataFrame:
    """One request per station and calendar month from ``first_month`` to ``last_month``."""
    months = F.sequence(F.trunc(first_month, "month"), F.trunc(last_month, "month"), F.expr("INTERVAL 1 MONTH"))
    per_month = stations.select(
        "station_id", "latitude", "longitude", "timezone", F.explode(months).alias("m")
    )
    return per_month.select(
        "station_id",
        "latitude",
        "longitude",
        F.date_format("m", "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.last_day("m"), "yyyy-MM-dd").alias("end_date"),
        "timezone",
    )


def fetch(
    requests: DataFrame,
    transport: Transport = http_transport,
    max_concurrency: int = 8,
    url: str = ARCHIVE_URL,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Send every request; one response row per request (status, body or error).

    The request code of this module is shipped to the executors by value, so
    the tasks do not need this package installed on the workers.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (
        requests.select(*REQUEST_COLUMNS)
        .repartition(max_concurrency)
        .mapInPandas(_fetcher(transport, url, timeout), RESPONSE_SCHEMA)
    )


def fetch_with_archive(
    requests: DataFrame,
    archive: DataFrame,
    transport: Transport = http_transport,
    max_concurrency: int = 8,
) -> DataFrame:
    """Serve windows held by a usable archived response; fetch only the others.

    The latest usable response per (station, window) comes from one
    aggregate; requests are matched to it with a join and the misses are
    found with an anti join, so the archive is never collected.
    """
    keys = ["station_id", "start_date", "end_date"]
    usable = classify_payloads(archive).where(F.col("verdict") == "ok")
    latest = usable.groupBy(*keys).agg(
        F.max_by(F.struct("fetched_at", "http_status", "body"), F.struct("fetched_at", "request_id")).alias("r")
    )
    hits = requests.join(latest, keys).select(
        *REQUEST_COLUMNS,
        F.lit("archive").alias("source"),
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.http_status").alias("http_status"),
        F.col("r.body").alias("body"),
        F.lit(None).cast("string").alias("error"),
    )
    misses = requests.join(latest.select(*keys), keys, "left_anti")
    return hits.unionByName(fetch(misses, transport, max_concurrency))


def replay_transport(responses: dict) -> Transport:
    """A transport answering from a dict keyed by (latitude, longitude, start_date, end_date)."""

    def send(url, params, timeout):
        key = (params["latitude"], params["longitude"], params["start_date"], params["end_date"])
        if key not in responses:
            return 404, json.dumps({"error": True, "reason": "not found"})
        return 200, responses[key]

    return send


def fetch_into_table(
    requests: DataFrame,
    archive: DataFrame,
    target: str,
    transport: Transport = http_transport,
    max_concurrency: int = 8,
) -> DataFrame:
    """Fetch once and store the responses at ``target``; later reads never call the service again."""
    fetch_with_archive(requests, archive, transport, max_concurrency).write.mode("errorifexists").parquet(target)
    return requests.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(target)
