import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import calendar_columns
from ridelake.operators import reports as R
from ridelake.schemas import PREPARED_COLUMNS

D = dt.date

# (day, mode, operator, passengers, rain, max temperature)
SLICE_ROWS = [
    (D(2025, 1, 2), "Colectivo", "Alfa", 100, 0.0, 28.0),
    (D(2025, 1, 2), "Colectivo", "Beta", 50, 0.0, 28.0),
    (D(2025, 1, 2), "Tren", "Gamma", 50, 0.0, 28.0),
    (D(2025, 1, 3), "Colectivo", "Alfa", 120, 2.5, 30.0),
    (D(2025, 1, 4), "Colectivo", "Beta", 60, 0.0, 33.0),
    (D(2025, 1, 4), "Tren", "Gamma", 20, 0.0, 33.0),
    (D(2025, 1, 5), "Colectivo", "Beta", 40, None, None),
    (D(2025, 1, 9), "Colectivo", "Beta", 70, 1.0, 22.0),
]


def make_slice(spark, rows):
    df = spark.createDataFrame(
        rows,
        "dia_transporte date, tipo_transporte string, nombre_empresa string, cantidad bigint, "
        "precipitacion_total double, temp_max double",
    )
    df = df.withColumns(
        {
            "provincia": F.lit("Buenos Aires"),
            "municipio": F.lit("X"),
            "jurisdiccion": F.lit("CABA"),
            "linea": F.lit("1"),
            "temp_promedio": F.col("temp_max") - 5,
            "temp_min": F.col("temp_max") - 10,
        }
    ).withColumns(calendar_columns("dia_transporte"))
    return df.select(*PREPARED_COLUMNS)


@pytest.fixture(scope="module")
def fixture_slice(spark):
    return make_slice(spark, SLICE_ROWS)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_rain_impact(fixture_slice):
    r = one(R.rain_impact(fixture_slice))
    assert r.d_lluvia == pytest.approx(95.0)
    assert r.d_seco == pytest.approx(140.0)
    assert r.imp_lluvia == pytest.approx(-32.142857, abs=1e-6)


def test_heat(fixture_slice):
    r = one(R.heat_impact(fixture_slice))
    assert r.umbral_calor == 30.0
    assert r.d_calor == pytest.approx(100.0)
    assert r.d_fresco == pytest.approx(135.0)
    assert r.imp_calor == pytest.approx(-25.925926, abs=1e-6)


def test_heat_without_hot_day(spark):
    rows = [r for r in SLICE_ROWS if r[0] != D(2025, 1, 4)]
    s = make_slice(spark, rows)
    r = one(R.heat_impact(s))
    assert r.umbral_calor == pytest.approx(29.2)
    assert r.d_calor == pytest.approx(120.0)
    assert r.d_fresco == pytest.approx(135.0)
    assert r.imp_calor == pytest.approx(-11.111111, abs=1e-6)


def test_weekend(fixture_slice):
    r = one(R.weekend_impact(fixture_slice))
    assert r.p_fin == pytest.approx(60.0)
    assert r.p_lab == pytest.approx(130.0)
    assert r.imp_finde == pytest.approx(-53.846154, abs=1e-6)


def test_leader_and_share(fixture_slice):
    r = one(R.leading_operator(fixture_slice))
    assert (r.top_empresa, r.pasajeros_top) == ("Alfa", 220)
    assert one(R.leader_market_share(fixture_slice)).cuota == pytest.approx(43.137255, abs=1e-6)


def test_rolling_trend(fixture_slice):
    rows = R.rolling_trend(fixture_slice).orderBy("tipo_transporte", "dia_transporte").collect()
    by_mode = {}
    for r in rows:
        by_mode.setdefault(r.tipo_transporte, []).append(r.tendencia)
    assert by_mode["Colectivo"] == pytest.approx([150, 135, 110, 92.5, 88])
    assert by_mode["Tren"] == pytest.approx([50, 35])


def test_mode_weather_mean(fixture_slice):
    got = {(r.tipo_transporte, r.clima): r.cantidad for r in R.mode_weather_mean(fixture_slice).collect()}
    assert got == pytest.approx({("Colectivo", "Lluvia"): 95.0, ("Colectivo", "Seco"): 62.5, ("Tren", "Seco"): 35.0})


def test_weekday_pivot(fixture_slice):
    got = {r.tipo_transporte: r for r in R.weekday_pivot(fixture_slice).collect()}
    c, t = got["Colectivo"], got["Tren"]
    assert (c.Jueves, c.Viernes, c.Sabado, c.Domingo, c.Lunes) == (110.0, 120.0, 60.0, 40.0, 0.0)
    assert (t.Jueves, t.Sabado, t.Viernes) == (50.0, 20.0, 0.0)


def test_top_operators(fixture_slice):
    rows = R.top_operators(fixture_slice).orderBy("posicion").collect()
    assert [(r.nombre_empresa, r.cantidad, r.posicion) for r in rows] == [
        ("Alfa", 220, 1),
        ("Beta", 220, 2),
        ("Gamma", 70, 3),
    ]


def test_market_share_ranks(fixture_slice):
    rows = R.operator_market_share(fixture_slice).orderBy("posicion").collect()
    assert [r.nombre_empresa for r in rows] == ["Alfa", "Beta", "Gamma"]
    assert [r.posicion for r in rows] == [1, 2, 3]
    assert sum(r.cuota for r in rows) == pytest.approx(100.0)


def test_empty_slice(spark, fixture_slice):
    empty = fixture_slice.where(F.lit(False))
    r = one(R.kpi_summary(empty))
    assert (r.d_lluvia, r.imp_lluvia, r.umbral_calor, r.top_empresa, r.pasajeros_top, r.cuota) == (
        0.0,
        0.0,
        None,
        "Sin Datos",
        0,
        0.0,
    )


def test_kpi_by_province_matches_summary(spark, fixture_slice):
    other = make_slice(spark, [(D(2025, 1, 2), "Tren", "Zeta", 10, 0.0, 20.0)]).withColumn(
        "provincia", F.lit("Chaco")
    )
    both = fixture_slice.unionByName(other)
    by_prov = {r.provincia: r for r in R.kpi_by_province(both).collect()}
    summary = one(R.kpi_summary(fixture_slice))
    ba = by_prov["Buenos Aires"]
    for c in R.KPI_COLUMNS:
        assert getattr(ba, c) == pytest.approx(getattr(summary, c)) if isinstance(getattr(ba, c), float) else getattr(ba, c) == getattr(summary, c)
    assert by_prov["Chaco"].top_empresa == "Zeta"


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_number_rows_loses_no_row(spark, partitions):
    from ridelake.operators.ranking import number_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        totals = spark.range(300_000).select(((F.col("id") * 7919) % 300_000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
        rows = number_rows(totals.groupBy("name").agg(F.sum("k").alias("k")), [F.desc("k")], "pos")
        got = rows.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.count_if(F.col("pos") != 300_000 - F.col("k"))).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(got) == (300_000, 300_000, 1, 300_000, 0)
