"""Rain and heat impact of every province under the weather of its own station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.preparation import PREPARED_FACT_SQL
from ridelake.operators.reports import impact_stats
from ridelake.operators.weather import DAILY_WEATHER_SQL, province_stations


def local_weather_impact(s: DataFrame, stations: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per province of a prepared slice, compared with ``daily`` weather of the province's station.

    Passengers are summed per province and day first, so the joins with
    stations and weather move one row per province and day.
    """
    days = s.groupBy("provincia", "dia_transporte", "es_finde").agg(F.sum("cantidad").alias("pasajeros"))
    weather = daily.select("station_id", "dia_transporte", F.col("precipitacion_total").alias("lluvia"), "temp_max", F.lit(1).alias("_known"))
    local = days.join(province_stations(stations), "provincia", "left").join(weather, ["station_id", "dia_transporte"], "left")
    stats = impact_stats(
        local,
        ["provincia"],
        F.first("station_id").alias("station_id"),
        F.count("dia_transporte").alias("dias"),
        F.count("_known").alias("dias_con_clima"),
    )
    return stats.select("provincia", "station_id", "dias", "dias_con_clima", "d_lluvia", "d_seco", "imp_lluvia", "umbral_calor", "d_calor", "d_fresco", "imp_calor")


# --- reference SQL (DuckDB) ---------------------------------------------------

LOCAL_WEATHER_IMPACT_SQL = f"""
WITH weather_payloads AS (SELECT * FROM network_payloads),
daily AS ({DAILY_WEATHER_SQL}),
st AS (SELECT provincia, min(station_id) AS station_id FROM network_stations GROUP BY provincia),
days AS (SELECT provincia, dia_transporte, sum(cantidad) AS p FROM ({PREPARED_FACT_SQL}) GROUP BY ALL),
j AS (SELECT days.*, st.station_id, daily.station_id IS NOT NULL AS known, precipitacion_total AS r, temp_max AS t
      FROM days LEFT JOIN st USING (provincia)
      LEFT JOIN daily ON daily.station_id = st.station_id AND daily.dia_transporte = days.dia_transporte),
u AS (SELECT provincia, CASE WHEN max(t) > 30 THEN 30.0 ELSE quantile_cont(t, 0.8) END AS umbral FROM j GROUP BY provincia),
m AS (SELECT provincia, any_value(station_id) AS station_id, count(*) AS dias, count(*) FILTER (WHERE known) AS con,
             avg(p) FILTER (WHERE r > 0) AS wet, avg(p) FILTER (WHERE r = 0) AS dry, any_value(umbral) AS umbral,
             avg(p) FILTER (WHERE t >= umbral) AS hot, avg(p) FILTER (WHERE t < umbral) AS cool
      FROM j JOIN u USING (provincia) GROUP BY provincia)
SELECT provincia, station_id, dias, con AS dias_con_clima, wet AS d_lluvia, dry AS d_seco,
       CASE WHEN wet IS NOT NULL AND dry > 0 THEN (wet - dry) / dry * 100 ELSE 0.0 END AS imp_lluvia,
       umbral AS umbral_calor, hot AS d_calor, cool AS d_fresco,
       CASE WHEN hot IS NOT NULL AND cool > 0 THEN (hot - cool) / cool * 100 ELSE 0.0 END AS imp_calor
FROM m
"""

_NETWORK = f"""
weather_payloads AS (SELECT * FROM network_payloads),
daily AS ({DAILY_WEATHER_SQL})
"""

FILL_WEATHER_GAPS_SQL = f"""
WITH {_NETWORK},
st AS (SELECT provincia, min(station_id) AS station_id FROM network_stations GROUP BY provincia),
t AS (SELECT row_number() OVER () AS r, p.*, st.station_id FROM ({PREPARED_FACT_SQL}) p LEFT JOIN st USING (provincia))
SELECT t.dia_transporte, provincia, municipio, jurisdiccion, cantidad, tipo_transporte, linea, nombre_empresa, t.station_id,
       d.dia_transporte AS dia_clima, d.dia_transporte <> t.dia_transporte AS estimado,
       d.temp_promedio, d.temp_max, d.temp_min, d.precipitacion_total
FROM t LEFT JOIN daily d ON d.station_id = t.station_id AND abs(d.dia_transporte - t.dia_transporte) <= 3
QUALIFY row_number() OVER (PARTITION BY r ORDER BY abs(d.dia_transporte - t.dia_transporte), d.dia_transporte) = 1
"""

MISSING_WEATHER_DAYS_SQL = f"""
WITH {_NETWORK},
wanted AS (SELECT station_id, latitude, longitude, timezone, CAST(d AS DATE) AS d
           FROM network_stations, range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) g(d)),
missing AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY station_id ORDER BY d) AS INTEGER) AS run
            FROM wanted ANTI JOIN daily ON daily.station_id = wanted.station_id AND daily.dia_transporte = d)
SELECT station_id, latitude, longitude, timezone, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS dias
FROM missing GROUP BY station_id, latitude, longitude, timezone, run
"""
