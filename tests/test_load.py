"""Cleaning, deduplication, guarded writes, the fact load and merges."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelake.operators.cleaning import clean_trips, dedupe_latest
from ridelake.schemas import FACT_SCHEMA
from ridelake.sources.tables import EmptyFrameError, TableExistsError, table_scan, write_fact

RAW_COLS = "PROVINCIA string, MUNICIPIO string, JURISDICCION string, CANTIDAD string, DIA_TRANSPORTE string, " \
    "TIPO_TRANSPORTE string, LINEA string, NOMBRE_EMPRESA string, DATO_PRELIMINAR string"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ridelake-load-")


def test_clean_trips_fills_parses_and_drops(spark):
    raw = spark.createDataFrame(
        [
            ("NA", "", None, "n/a", "9/7/2024", "tren", "R7", "Sur", None),
            (" j.n ", "LA PAZ", "NACIONAL", "-3.9", "10/07/2024", None, None, None, "SI"),
            ("salta", "x", "y", "1", "30/02/2024", "tren", "R7", "Sur", "NO"),
            ("salta", "x", "y", "1", None, "tren", "R7", "Sur", "NO"),
        ],
        RAW_COLS,
    )
    out = clean_trips(raw)
    assert "dato_preliminar" not in out.columns
    rows = {r.dia_transporte.day: (r.provincia, r.municipio, r.jurisdiccion, r.cantidad) for r in out.collect()}
    assert rows == {9: ("Desconocida", "Desconocido", "Desconocida", 0), 10: ("J.N", "La Paz", "Nacional", -3)}


def test_clean_trips_labels_and_filter(spark):
    raw = spark.createDataFrame(
        [("\tx ", "   ", "SIN DATOS", "-12.7", "2/1/2025", "Tren", "B", "E", "No"),
         ("  BUENOS AIRES ", "m", "j", "NA", "2/1/2025", "Tren", "B", "E", "No"),
         ("Caba", "m", "j", "1", "2/1/2025", "Tren", "B", "E", "No")],
        RAW_COLS,
    )
    (x,) = clean_trips(raw).where(F.col("provincia") == "X").collect()
    assert (x.municipio, x.jurisdiccion, x.cantidad) == ("", "Sin datos", -12)
    kept = clean_trips(raw, "buenos aires").collect()
    assert [(r.provincia, r.cantidad) for r in kept] == [("Buenos Aires", 0)]


def test_dedupe_latest(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    schema = "source_file string, ingested_at timestamp_ntz, DIA_TRANSPORTE string, NOMBRE_EMPRESA string, " \
        "LINEA string, TIPO_TRANSPORTE string, JURISDICCION string, PROVINCIA string, MUNICIPIO string, " \
        "CANTIDAD string, DATO_PRELIMINAR string"
    rows = [
        ("f1", t1, "1/1/2025", "E", None, "T", "J", "P", "M", "10", "SI"),
        ("f1_rev1", t2, "1/1/2025", "E", None, "T", "J", "P", "M", "12", "NO"),
        ("f1_rev1", t2, "1/1/2025", "E", None, "T", "J", "P", "M", "12", "NO"),
        ("f2", t2, "1/1/2025", "E", None, "T", "J", "P", "M", "13", "NO"),
        ("f3", t1, "2/1/2025", "E", "L", "T", "J", "P", "M", "5", "NO"),
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.source_file, r.CANTIDAD) for r in dedupe_latest(df).collect())
    assert got == [("f1_rev1", "12"), ("f2", "13"), ("f3", "5")]


def fact_rows(spark, n=3):
    rows = [(dt.date(2025, 1, 1 + i), "P", "M", "J", 10 * (i + 1), "T", "L", "E", 1.0, 2.0, 0.5, 0.0) for i in range(n)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_writers(spark, scratch):
    path = os.path.join(scratch, "fact")
    write_fact(fact_rows(spark, 3), path, "replace")
    write_fact(fact_rows(spark, 2), path, "replace")
    assert table_scan(spark, path).count() == 2
    write_fact(fact_rows(spark, 1), path, "append")
    assert table_scan(spark, path).count() == 3
    with pytest.raises(EmptyFrameError):
        write_fact(fact_rows(spark, 0), path, "replace")
    assert table_scan(spark, path).count() == 3
    with pytest.raises(TableExistsError):
        write_fact(fact_rows(spark, 1), path, "fail")
    assert table_scan(spark, path).count() == 3


def _lines(spark):
    header = "DIA_TRANSPORTE;NOMBRE_EMPRESA;LINEA;TIPO_TRANSPORTE;JURISDICCION;PROVINCIA;MUNICIPIO;CANTIDAD;DATO_PRELIMINAR"
    body = ["01/01/2025;E1;1;TREN;X;Cordoba;M;5;NO", "02/01/2025;E2;2;COLECTIVO;X;Salta;M;7;SI"]
    rows = [("f.csv", i + 1, bytearray(t.encode())) for i, t in enumerate([header] + body)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line binary")


def _payloads(spark, hourly):
    schema = ("request_id bigint, station_id bigint, latitude double, longitude double, start_date string, "
              "end_date string, hourly_vars string, timezone string, fetched_at timestamp_ntz, http_status int, body string")
    body = json.dumps({"hourly": hourly}) if hourly is not None else None
    status = 200 if hourly is not None else 500
    return spark.createDataFrame(
        [(1, 7, 0.0, 0.0, "2025-01-01", "2025-01-31", "t", "z", dt.datetime(2025, 2, 1), status, body)], schema)


def test_catalog_table_writers(spark):
    from ridelake.sources.tables import catalog_table_scan, write_catalog_table

    name = "fact_writer_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    write_catalog_table(fact_rows(spark, 3), name, "fail")
    with pytest.raises(TableExistsError):
        write_catalog_table(fact_rows(spark, 1), name, "fail")
    write_catalog_table(fact_rows(spark, 2), name, "append")
    assert catalog_table_scan(spark, name).count() == 5
    with pytest.raises(EmptyFrameError):
        write_catalog_table(fact_rows(spark, 0), name, "replace")
    write_catalog_table(fact_rows(spark, 1), name, "replace")
    assert catalog_table_scan(spark, name).count() == 1
    spark.sql(f"DROP TABLE {name}")


def test_cleaning_steps_on_partial_frames(spark):
    from ridelake.operators import cleaning as CL

    no_municipio = spark.createDataFrame(
        [(None, "x", "5", "2/1/2025", "Tren", "L", "E", "SI")],
        "PROVINCIA string, JURISDICCION string, CANTIDAD string, DIA_TRANSPORTE string, "
        "TIPO_TRANSPORTE string, LINEA string, NOMBRE_EMPRESA string, DATO_PRELIMINAR string",
    )
    (row,) = clean_trips(no_municipio).collect()
    assert row.provincia == "Desconocida" and "municipio" not in row.asDict()
    with pytest.raises(ValueError):
        clean_trips(no_municipio.drop("DIA_TRANSPORTE"))
    lowered = CL.lowercase_columns(no_municipio)
    assert lowered.columns[0] == "provincia"
    assert "dato_preliminar" not in CL.drop_optional_columns(lowered).columns
    assert CL.drop_optional_columns(CL.drop_optional_columns(lowered)).columns == CL.drop_optional_columns(lowered).columns
    filled = CL.fill_missing_labels(lowered).collect()[0]
    assert filled.provincia == "Desconocida"


def test_exclude_boats_keeps_null_modes(spark):
    from ridelake.operators.cleaning import exclude_boats

    df = spark.createDataFrame([("LANCHAS",), ("Tren",), (None,), ("lancha colectiva",)], "tipo_transporte string")
    assert sorted(r.tipo_transporte or "" for r in exclude_boats(df).collect()) == ["", "Tren"]
