"""Hourly weather archive responses: validation and flattening.

Each stored response carries the request (station, point, date window), the
HTTP status and the JSON body.  A usable body holds ``hourly`` with parallel
arrays ``time``, ``temperature_2m`` and ``precipitation``.  Parsing is done
with ``from_json`` and higher-order array functions, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURLY_VARIABLES = ("time", "temperature_2m", "precipitation")

_HOURLY_SCHEMA = "time: array<string>, temperature_2m: array<double>, precipitation: array<double>"
_LOCAL_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"

VERDICTS = ("http_error", "unparsable", "no_hourly", "missing_variable", "ragged", "bad_time", "ok")


def parse_local_minute(t: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` text to a timestamp without zone; null if not a valid date-time."""
    return F.when(t.rlike(_LOCAL_MINUTE), t.try_cast("timestamp_ntz"))


def _parsed(payloads: DataFrame) -> DataFrame:
    body = F.col("body")
    # As the only element of an array, the body is read to its end; text after the object makes it unreadable.
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & body.rlike(r"\}\s*\z")
    # A member that isn't an object itself, such as a text holding JSON, gives no map.
    members = F.from_json(body, "hourly map<string,string>")["hourly"]
    return payloads.withColumns(
        {
            "_keys": F.when(alone, F.json_object_keys(body)),
            "_hkeys": F.map_keys(members),
            "_h": F.from_json(body, f"hourly struct<{_HOURLY_SCHEMA}>")["hourly"],
        }
    )


def _verdict() -> Column:
    h = F.col("_h")
    hk = F.col("_hkeys")
    times = h["time"]
    has_all = F.lit(True)
    for v in HOURLY_VARIABLES:
        has_all = has_all & F.array_contains(hk, v) & h[v].isNotNull()
    ragged = (F.size(times) != F.size(h["temperature_2m"])) | (
        F.size(times) != F.size(h["precipitation"])
    )
    bad_time = F.exists(times, lambda t: t.isNotNull() & parse_local_minute(t).isNull())
    return (
        F.when(F.col("http_status") != 200, "http_error")
        .when(F.col("body").isNull() | F.col("_keys").isNull(), "unparsable")
        .when(hk.isNull() | (F.size(hk) == 0), "no_hourly")
        .when(~has_all, "missing_variable")
        .when(ragged, "ragged")
        .when(bad_time, "bad_time")
        .otherwise("ok")
    )


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per request; stored copies of a response are identical."""
    return payloads.dropDuplicates(["request_id"])


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Responses with their parsed hourly arrays, ``verdict`` and ``n_hours``."""
    df = _parsed(distinct_payloads(payloads)).withColumn("verdict", _verdict())
    return df.withColumn(
        "n_hours", F.when(F.col("verdict") == "ok", F.size(F.col("_h")["time"]).cast("int"))
    )


def payload_validation(payloads: DataFrame) -> DataFrame:
    """One row per request: usable (``ok``) or the first reason it cannot become hourly rows."""
    return classify_payloads(payloads).select(
        "request_id", "station_id", "fetched_at", "verdict", "n_hours"
    )


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def hourly_readings(payloads: DataFrame) -> DataFrame:
    """One row per hour reading of every usable response (null time entries skipped)."""
    ok = classify_payloads(payloads).where(F.col("verdict") == "ok")
    h = F.col("_h")
    zipped = F.arrays_zip(h["time"], h["temperature_2m"], h["precipitation"])
    rows = ok.select(
        "request_id",
        "station_id",
        "fetched_at",
        F.posexplode(zipped).alias("pos", "r"),
    )
    r = F.col("r")
    time = parse_local_minute(r["time"])
    return rows.select(
        "request_id",
        "station_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        time.alias("time"),
        F.to_date(time).alias("dia"),
        _no_nan(r["temperature_2m"]).alias("temperature_2m"),
        _no_nan(r["precipitation"]).alias("precipitation"),
    ).where(F.col("time").isNotNull())


# --- reference SQL (DuckDB) ---------------------------------------------------

_TIME_OK = (
    "regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL"
)

_CLASSIFIED_SQL = f"""
WITH p AS (SELECT DISTINCT ON (request_id) * FROM weather_payloads ORDER BY request_id),
b AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                     THEN json_extract(body, '$.hourly') END AS h,
             body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AS is_object
      FROM p),
c AS (SELECT *, h IS NOT NULL AND json_type(h) = 'OBJECT' AND len(json_keys(h)) > 0 AS has_hourly,
             h IS NOT NULL AND json_type(h) = 'OBJECT'
               AND coalesce(json_type(h, '$.time') = 'ARRAY', false)
               AND coalesce(json_type(h, '$.temperature_2m') = 'ARRAY', false)
               AND coalesce(json_type(h, '$.precipitation') = 'ARRAY', false) AS has_all
      FROM b),
d AS (SELECT *,
             CASE WHEN has_all THEN from_json(json_extract(h, '$.time'), '["VARCHAR"]') END AS times,
             CASE WHEN has_all THEN from_json(json_extract(h, '$.temperature_2m'), '["DOUBLE"]') END AS temps,
             CASE WHEN has_all THEN from_json(json_extract(h, '$.precipitation'), '["DOUBLE"]') END AS rains
      FROM c),
v AS (SELECT *,
             CASE WHEN http_status <> 200 THEN 'http_error'
                  WHEN NOT is_object THEN 'unparsable'
                  WHEN NOT has_hourly THEN 'no_hourly'
                  WHEN NOT has_all THEN 'missing_variable'
                  WHEN len(times) <> len(temps) OR len(times) <> len(rains) THEN 'ragged'
                  WHEN list_bool_or(list_transform(times, lambda t: t IS NOT NULL AND NOT ({_TIME_OK}))) THEN 'bad_time'
                  ELSE 'ok' END AS verdict
      FROM d)
"""

PAYLOAD_VALIDATION_SQL = _CLASSIFIED_SQL + """
SELECT request_id, station_id, fetched_at, verdict,
       CASE WHEN verdict = 'ok' THEN CAST(len(times) AS INTEGER) END AS n_hours
FROM v
"""

HOURLY_READINGS_SQL = _CLASSIFIED_SQL + """,
e AS (SELECT request_id, station_id, fetched_at, times, temps, rains,
             unnest(range(len(times))) AS i
      FROM v WHERE verdict = 'ok')
SELECT request_id, station_id, fetched_at, CAST(i AS INTEGER) AS pos,
       strptime(times[i + 1], '%Y-%m-%dT%H:%M') AS time,
       CAST(strptime(times[i + 1], '%Y-%m-%dT%H:%M') AS DATE) AS dia,
       CASE WHEN isnan(temps[i + 1]) THEN NULL ELSE temps[i + 1] END AS temperature_2m,
       CASE WHEN isnan(rains[i + 1]) THEN NULL ELSE rains[i + 1] END AS precipitation
FROM e WHERE times[i + 1] IS NOT NULL
"""


def hour_texts(payloads: DataFrame) -> DataFrame:
    """Every distinct hour text of the responses whose time array can be read, parsed to a day.

    ``time`` is the local timestamp and ``dia`` its day; both are null when
    the text is not a valid ``yyyy-MM-ddTHH:mm`` date-time.
    """
    readable = classify_payloads(payloads).where(F.col("verdict").isin("ok", "ragged", "bad_time"))
    values = readable.select(F.explode(F.col("_h")["time"]).alias("valor")).distinct()
    values = values.where(F.col("valor").isNotNull())
    time = parse_local_minute(F.col("valor"))
    return values.select("valor", time.alias("time"), F.to_date(time).alias("dia"))
