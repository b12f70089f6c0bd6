"""Archive response validation and the daily weather roll-up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridelake.operators.weather import clean_weather, daily_weather, join_trips_weather
from ridelake.sources.weather_archive import hourly_readings, payload_validation

SCHEMA = (
    "request_id bigint, station_id bigint, latitude double, longitude double, start_date string, "
    "end_date string, hourly_vars string, timezone string, fetched_at timestamp_ntz, http_status int, body string"
)


def payload(rid, body, status=200, station=1, fetched=dt.datetime(2025, 2, 1)):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, station, -34.6, -58.4, "2025-01-01", "2025-01-31", "temperature_2m,precipitation",
            "America/Argentina/Buenos_Aires", fetched, status, text)


FIXTURE_HOURLY = {
    "time": ["2025-01-01T00:00", "2025-01-01T23:00", "2025-01-02T00:00", "2025-01-02T01:00", "2025-01-03T00:00"],
    "temperature_2m": [20.0, 20.5, 31.0, None, None],
    "precipitation": [0.0, 0.0, 0.25, 1.5, None],
}


def test_fixture_day_rollup(spark):
    df = spark.createDataFrame([payload(1, {"hourly": FIXTURE_HOURLY})], SCHEMA)
    got = {r.dia_transporte: r for r in clean_weather(df).collect()}
    d1, d2, d3 = (got[dt.date(2025, 1, d)] for d in (1, 2, 3))
    assert (d1.temp_promedio, d1.temp_max, d1.temp_min, d1.precipitacion_total) == (20.2, 20.5, 20.0, 0.0)
    assert (d2.temp_promedio, d2.temp_max, d2.temp_min, d2.precipitacion_total) == (31.0, 31.0, 31.0, 1.75)
    assert (d3.temp_promedio, d3.temp_max, d3.temp_min, d3.precipitacion_total) == (None, None, None, 0.0)


def test_verdicts(spark):
    good = {"hourly": {"time": ["2025-01-01T00:00", None], "temperature_2m": [1.0, 2.0], "precipitation": [0.0, 0.0]}}
    rows = [
        payload(1, good),
        payload(2, None, status=500),
        payload(3, "not json"),
        payload(4, "[1, 2]"),
        payload(5, {}),
        payload(6, {"hourly": {}}),
        payload(7, {"hourly": "x"}),
        payload(8, {"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [1.0]}}),
        payload(9, {"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [1.0, 2.0], "precipitation": [0.0]}}),
        payload(10, {"hourly": {"time": ["2025-01-01 00:00"], "temperature_2m": [1.0], "precipitation": [0.0]}}),
        payload(11, {"hourly": {"time": ["2025-02-30T00:00"], "temperature_2m": [1.0], "precipitation": [0.0]}}),
    ]
    df = spark.createDataFrame(rows + rows[:1], SCHEMA)
    got = {r.request_id: (r.verdict, r.n_hours) for r in payload_validation(df).collect()}
    assert got == {
        1: ("ok", 2),
        2: ("http_error", None),
        3: ("unparsable", None),
        4: ("unparsable", None),
        5: ("no_hourly", None),
        6: ("no_hourly", None),
        7: ("no_hourly", None),
        8: ("missing_variable", None),
        9: ("ragged", None),
        10: ("bad_time", None),
        11: ("bad_time", None),
    }
    hours = hourly_readings(df).collect()
    assert [(h.request_id, h.pos, h.time) for h in hours] == [(1, 0, dt.datetime(2025, 1, 1))]


def test_later_fetch_overrides_hour_by_hour(spark):
    early = {"hourly": {"time": ["2025-01-01T00:00", "2025-01-01T01:00"], "temperature_2m": [10.0, 10.0], "precipitation": [1.0, 1.0]}}
    late = {"hourly": {"time": ["2025-01-01T01:00", "2025-01-01T02:00"], "temperature_2m": [20.0, None], "precipitation": [0.5, 0.5]}}
    df = spark.createDataFrame(
        [payload(1, early, fetched=dt.datetime(2025, 2, 1)), payload(2, late, fetched=dt.datetime(2025, 3, 1))], SCHEMA
    )
    (row,) = daily_weather(df).collect()
    # hours: 00 from the early fetch (10, 1.0); 01 and 02 from the late one (20, 0.5) and (null, 0.5)
    assert (row.temp_promedio, row.temp_max, row.temp_min, row.precipitacion_total) == (15.0, 20.0, 10.0, 2.0)


def test_join_keeps_rows_without_weather(spark):
    df = spark.createDataFrame([payload(1, {"hourly": FIXTURE_HOURLY})], SCHEMA)
    trips = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 10), (dt.date(2025, 1, 1), 10), (dt.date(2025, 1, 9), 5)],
        "dia_transporte date, cantidad bigint",
    )
    out = join_trips_weather(trips, clean_weather(df)).collect()
    assert len(out) == 3 and sum(r.cantidad for r in out) == 25
    assert [r.temp_max for r in out if r.dia_transporte == dt.date(2025, 1, 9)] == [None]


@pytest.mark.parametrize(("body", "verdict"), [('{"hourly": {"a": 1}} x', "unparsable"), ("[1]", "unparsable"), ('{"hourly": "{\\"time\\": []}"}', "no_hourly"), ('{"hourly": [1]}', "no_hourly"), ('{"hourly": {}}', "no_hourly"), ("{}", "no_hourly"), ('{"hourly": {"time": []}}', "missing_variable"), ('{"hourly": {"time": [], "temperature_2m": [], "precipitation": []}} ', "ok")])
def test_verdict_of_odd_bodies(spark, body, verdict):
    rows = spark.createDataFrame([payload(1, {})], SCHEMA).withColumn("body", F.lit(body))
    assert payload_validation(rows).first().verdict == verdict
