import datetime as dt
import json

from pyspark.sql import functions as F

from ridelake.plans.dashboard import slice_report
from ridelake.sources import weather_fetch as WF
from tests.test_reports import SLICE_ROWS, make_slice

PAYLOAD_SCHEMA = (
    "request_id bigint, station_id bigint, latitude double, longitude double, start_date string, "
    "end_date string, hourly_vars string, timezone string, fetched_at timestamp_ntz, http_status int, body string"
)


def test_monthly_requests(spark):
    stations = spark.createDataFrame([(1, -34.6, -58.4, "America/Argentina/Buenos_Aires")],
                                     "station_id bigint, latitude double, longitude double, timezone string")
    reqs = WF.monthly_requests(stations, F.lit(dt.date(2024, 1, 15)), F.lit(dt.date(2024, 3, 2))).collect()
    assert [(r.start_date, r.end_date) for r in reqs] == [
        ("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"), ("2024-03-01", "2024-03-31")]


def test_fetch_serves_archive_and_fetches_misses(spark):
    body = json.dumps({"hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [1.0], "precipitation": [0.0]}})
    archive = spark.createDataFrame(
        [(10, 1, -34.6, -58.4, "2024-01-01", "2024-01-31", "t", "z", dt.datetime(2024, 2, 1), 200, body),
         (11, 1, -34.6, -58.4, "2024-02-01", "2024-02-29", "t", "z", dt.datetime(2024, 3, 1), 502, None)],
        PAYLOAD_SCHEMA,
    )
    requests = spark.createDataFrame(
        [(1, -34.6, -58.4, "2024-01-01", "2024-01-31", "z"), (1, -34.6, -58.4, "2024-02-01", "2024-02-29", "z"),
         (1, -34.6, -58.4, "2024-03-01", "2024-03-31", "z")],
        "station_id bigint, latitude double, longitude double, start_date string, end_date string, timezone string",
    )
    # made-up service answers for the test: February is known, March is not
    transport = WF.replay_transport({(-34.6, -58.4, "2024-02-01", "2024-02-29"): body})
    got = {r.start_date: r for r in WF.fetch_with_archive(requests, archive, transport, 2).collect()}
    assert got["2024-01-01"].source == "archive" and got["2024-01-01"].body == body
    assert got["2024-02-01"].source == "api" and got["2024-02-01"].http_status == 200
    assert got["2024-03-01"].http_status == 404 and got["2024-03-01"].error == "http 404"
    assert got["2024-03-01"].body is None


def test_slice_report_sections(spark):
    s = make_slice(spark, SLICE_ROWS)
    rows = slice_report(s, provincia="Buenos Aires").collect()
    sections = {r.seccion for r in rows}
    assert sections == {"limites", "provincias", "jurisdicciones", "indicadores", "tendencia", "clima", "semana", "empresas"}
    (kpi,) = [json.loads(r.valor) for r in rows if r.seccion == "indicadores"]
    assert kpi["top_empresa"] == "Alfa" and kpi["umbral_calor"] == 30.0
    assert len([r for r in rows if r.seccion == "empresas"]) == 3


def test_fetch_job_serves_exactly_the_usable_archived_windows(spark, small_dir):
    from ridelake.plans import jobs
    from ridelake.sources.weather_archive import classify_payloads

    got = jobs.weather_fetch(spark, small_dir).collect()
    served = {(r.station_id, r.start_date, r.end_date) for r in got if r.source == "archive"}
    usable = {
        (r.station_id, r.start_date, r.end_date)
        for r in classify_payloads(jobs.payloads(spark, small_dir)).where("verdict = 'ok'").collect()
    }
    requested = {(r.station_id, r.start_date, r.end_date) for r in got}
    assert served == usable & requested
    assert len(got) == len(requested)  # one response per request
    assert all(r.http_status == 200 and r.body for r in got if r.source == "archive")


def test_figures_of_a_dated_province(spark):
    from ridelake.plans.dashboard import slice_figures
    from tests.test_reports import make_slice

    days = [dt.date(2025, 1, 6), dt.date(2025, 1, 7), dt.date(2025, 3, 1)]
    s = make_slice(spark, [(d, "Tren", "Sur", 100 * (i + 1), float(i), 20.0) for i, d in enumerate(days)])
    s = s.withColumn("provincia", F.when(F.col("dia_transporte") == F.lit(days[1]), "Salta").otherwise("Buenos Aires"))
    got = {(r.seccion, r.clave, r.serie): r.valor if r.texto is None else r.texto for r in slice_figures(s, "2025-01-01", "2025-01-31", "Buenos Aires").collect()}
    assert got["limites", "max_date", ""] == "2025-03-01"
    assert {k[1] for k in got if k[0] == "provincia"} == {"Buenos Aires", "Salta"}
    assert got["operador", "Sur", ""] == 100 and got["tendencia", "2025-01-06", "Tren"] == 100
    assert got["kpi", "top_empresa", ""] == "Sur" and got["kpi", "cuota", ""] == 100
