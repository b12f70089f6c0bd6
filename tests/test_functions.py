import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import (
    calendar_columns,
    canonical_jurisdiction,
    canonical_province,
    capitalize_first,
    coerce_count,
    parse_dayfirst_date,
    rain_label,
    repair_operator_name,
    round_half_even,
    strip_blanks,
    strip_line_prefix,
    title_case,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    rows = one_col(spark, values, dtype).select(F.col("v"), fn(F.col("v")).alias("r")).collect()
    return {r.v: r.r for r in rows}


TITLE_SAMPLES = [
    "o'higgins s.a.",
    "LINEA 1RA-sur",
    "C.a.b.a",
    "ciudad autï¿½noma de buenos aires",
    "CÓRDOBA",
    "entre ríos",
    "ÑANDÚ  norte",
    "x2y",
    "",
    "a_b c-d",
    "sin datos de provincia",
]


@pytest.mark.parametrize("value", TITLE_SAMPLES)
def test_title_case_matches_python(spark, value):
    got = apply(spark, title_case, [value])[value]
    assert got == value.title()


def test_strip_blanks_matches_python(spark):
    values = ["\tx ", "  spaced  ", "   ", "\x1cz\x1f", " em　", "keep inner  gap"]
    got = apply(spark, strip_blanks, values)
    for v in values:
        assert got[v] == v.strip()


def test_capitalize_matches_python(spark):
    values = ["SIN DATOS DE JURISDICCIÓN", "tren ", "nACIONAL urbana", "x", ""]
    got = apply(spark, capitalize_first, values)
    for v in values:
        assert got[v] == v.capitalize()
    assert apply(spark, capitalize_first, [None])[None] is None


def test_parse_dayfirst_date(spark):
    good = {"2/1/2025": dt.date(2025, 1, 2), "02/01/2025": dt.date(2025, 1, 2)}
    bad = ["31/02/2025", "2025-01-02", "02/01/25", " 02/01/2025", "02/01/2025 00:00:00", "sin fecha"]
    got = apply(spark, parse_dayfirst_date, list(good) + bad + [None])
    for k, v in good.items():
        assert got[k] == v
    for k in bad:
        assert got[k] is None
    assert got[None] is None


def test_coerce_count(spark):
    values = ["123", "123.0", "12.7", "-12.7", "-15", None, "NA", "", "9223372036854775807", "0"]
    got = apply(spark, coerce_count, values)
    assert got == {
        "123": 123,
        "123.0": 123,
        "12.7": 12,
        "-12.7": -12,
        "-15": -15,
        None: 0,
        "NA": 0,
        "": 0,
        "9223372036854775807": 9223372036854775807,
        "0": 0,
    }


def test_coerce_count_rejects_text(spark):
    with pytest.raises(Exception):
        one_col(spark, ["abc"]).select(coerce_count("v")).collect()


def test_round_half_even(spark):
    got = apply(spark, lambda c: round_half_even(c, 1), [20.25, 20.35, 31.0, -0.05], "double")
    assert got[20.25] == 20.2
    assert got[31.0] == 31.0
    assert got[-0.05] == -0.0


def test_canonical_province(spark):
    cases = {
        "Ciudad Autï¿½Noma De Buenos Aires": "Buenos Aires",
        "C.A.B.A": "Buenos Aires",
        "C.A.B.A.": "Buenos Aires",
        "Caba": "Buenos Aires",
        "Jn": "Buenos Aires",
        "Desconocida": "Buenos Aires",
        "Sin Datos De Provincia": "Buenos Aires",
        "Entre Rï¿½Os": "Entre Ríos",
        "Rio Negro": "Río Negro",
        "Neuquen": "Neuquén",
        "Tucuman": "Tucumán",
        "Cordoba": "Córdoba",
        "Santa Fe": "Santa Fe",
        "Cï¿½Rdoba": "Cï¿½Rdoba",
        "Puerto Nuevo": "Río Negro",
        "Jn Sur": "Buenos Aires Sur",
        "Ex C.A.B.A. Sur": "Ex Buenos Aires",
    }
    got = apply(spark, canonical_province, list(cases))
    assert got == cases


def test_canonical_jurisdiction(spark):
    cases = {
        None: "CABA",
        "C.a.b.a.": "CABA",
        "Caba": "CABA",
        "Desconocida": "CABA",
        "SIN DATOS DE JURISDICCIÓN": "CABA",
        "Sin datos de jurisdicción": "CABA",
        "Nacional urbana": "Nacional Urbana",
    }
    assert apply(spark, canonical_jurisdiction, list(cases)) == cases


def test_strip_line_prefix(spark):
    cases = {"BSAS_LINEA_060": "060", "x_bsas_linea_7": "x_7", None: "None", "LINEA 4521": "LINEA 4521"}
    assert apply(spark, strip_line_prefix, list(cases)) == cases


def test_repair_operator_name(spark):
    cases = {
        "COMPAï¿½ï¿½A S.A.": "Compaña S.A.",
        "PEÑÑA": "Peñña",
        None: "None",
        "transportes s.a. ": "Transportes S.A. ",
    }
    assert apply(spark, repair_operator_name, list(cases)) == cases


def test_rain_label(spark):
    got = apply(spark, rain_label, [0.0, 0.25, None, float("nan")], "double")
    assert got[0.0] == "Seco" and got[0.25] == "Lluvia" and got[None] == "Seco"
    assert [v for k, v in got.items() if k is not None and k != k] == ["Seco"]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 6),)], "d date")
    rows = {r.d: r for r in df.select("d", *[c.alias(n) for n, c in calendar_columns("d").items()]).collect()}
    sunday = rows[dt.date(2025, 1, 5)]
    assert (sunday.dia_semana, sunday.dia_semana_es, sunday.es_finde) == ("Sunday", "7-Domingo", True)
    monday = rows[dt.date(2025, 1, 6)]
    assert (monday.dia_semana, monday.dia_semana_es, monday.es_finde) == ("Monday", "1-Lunes", False)


def test_title_case_falls_back_when_marker_present(spark):
    value = "abc def"  # made-up value holding the private-use marker
    assert apply(spark, title_case, [value])[value] == value.title()


@pytest.mark.parametrize(
    ("text", "count"),
    [("12.7", 12), ("-0.9", 0), (".5", 0), ("9007199254740993.0", 9007199254740993), ("1.5e3", 1500), ("-1.29e1", -12), (" 7 ", 7), (None, 0), ("NA", 0)],
)
def test_counts_keep_the_number_written(spark, text, count):
    assert apply(spark, coerce_count, [text])[text] == count


@pytest.mark.parametrize("text", ["12d", "12f", "0x1p3", "1,5", "inf", "1 2", "."])
def test_other_text_is_no_count(spark, text):
    with pytest.raises(Exception, match="not a passenger count"):
        apply(spark, coerce_count, [text])


def test_dates_in_another_format(spark):
    assert apply(spark, lambda c: parse_dayfirst_date(c, "dd-MM-yyyy"), ["05-02-2025"]) == {"05-02-2025": dt.date(2025, 2, 5)}
