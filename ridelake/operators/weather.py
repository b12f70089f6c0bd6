"""Daily weather from archive responses, and its join onto ridership rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import canonical_province, round_half_even
from ridelake.functions import sql_text as _sql
from ridelake.schemas import WEATHER_COLUMNS
from ridelake.operators.cleaning import CLEAN_TRIPS_SQL
from ridelake.sources.tables import stored
from ridelake.sources.weather_archive import HOURLY_READINGS_SQL, hourly_readings


def latest_hourly(payloads: DataFrame) -> DataFrame:
    """Hour readings where each (station, hour) comes from its latest fetch only.

    Among the usable responses holding an hour, the one with the latest
    ``fetched_at`` (then the largest ``request_id``) wins.  Rows are
    partitioned by (station, day) once; the per-hour window and the daily
    aggregate that follows both reuse that partitioning.
    """
    hours = hourly_readings(payloads).repartition("station_id", "dia")
    version = F.struct("fetched_at", "request_id")
    w = Window.partitionBy("station_id", "dia", "time")
    return (
        hours.withColumn("_version", version)
        .withColumn("_latest", F.max("_version").over(w))
        .where(F.col("_version") == F.col("_latest"))
        .drop("_version", "_latest")
    )


def daily_weather(payloads: DataFrame) -> DataFrame:
    """Per station and day: mean, max and min temperature (one decimal, ties to even) and rain."""
    return daily_weather_from_hours(latest_hourly(payloads))


# Readings are summed as decimals, so totals and means do not depend on the
# order in which partitions are combined and a mean that is exactly a
# rounding tie rounds to even every time.
_EXACT = "decimal(24,10)"


def daily_weather_from_hours(hours: DataFrame) -> DataFrame:
    """Roll hour readings (``station_id``, ``dia``, readings) up to daily weather.

    Temperatures: mean, maximum and minimum of the non-null readings, rounded
    to one decimal with ties to even (null when none).  Rain: sum of the
    non-null readings, unrounded, 0.0 when none.
    """
    t = F.col("temperature_2m")
    mean = F.avg(t.cast(_EXACT))
    daily = hours.groupBy("station_id", "dia").agg(
        F.bround(mean, 1).cast("double").alias("temp_promedio"),
        round_half_even(F.max(t), 1).alias("temp_max"),
        round_half_even(F.min(t), 1).alias("temp_min"),
        F.coalesce(F.sum(F.col("precipitation").cast(_EXACT)).cast("double"), F.lit(0.0)).alias(
            "precipitacion_total"
        ),
    )
    return daily.withColumnRenamed("dia", "dia_transporte")


def default_station(payloads: DataFrame):
    """The smallest station id among the responses, as a scalar subquery column."""
    return payloads.agg(F.min("station_id")).scalar()


def clean_weather(payloads: DataFrame, station_id: int | None = None) -> DataFrame:
    """Daily weather of one station (default: the smallest station id present)."""
    sid = F.lit(station_id) if station_id is not None else default_station(payloads)
    one = payloads.where(F.col("station_id") == sid)
    return daily_weather(one).drop("station_id")


def join_trips_weather(trips: DataFrame, daily: DataFrame) -> DataFrame:
    """Every trip row with the weather of its day; days without weather get nulls.

    ``daily`` has at most one row per day.  Store it first: Spark then knows
    its size and broadcasts it, so that trip rows don't shuffle.
    """
    weather = daily.select("dia_transporte", *WEATHER_COLUMNS)
    joined = trips.join(weather, "dia_transporte", "left")
    return joined.select(*trips.columns, *WEATHER_COLUMNS)


def province_stations(stations: DataFrame) -> DataFrame:
    """Station serving each province: the smallest station id among those of the province."""
    return stations.groupBy("provincia").agg(F.min("station_id").alias("station_id"))


def join_trips_weather_by_province(
    trips: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Every trip row with the weather of the station serving its repaired province; store ``daily`` first."""
    repaired = trips.withColumn("provincia", canonical_province("provincia"))
    served = repaired.join(province_stations(stations), "provincia", "left")
    weather = daily.select("station_id", "dia_transporte", *WEATHER_COLUMNS)
    out = served.join(weather, ["station_id", "dia_transporte"], "left")
    return out.select(*trips.columns, "station_id", *WEATHER_COLUMNS)


def nearest_weather(daily: DataFrame, max_days: int) -> DataFrame:
    """Per station and day, the nearest day with a row in ``daily``, at most ``max_days`` away; the earlier of two.

    Every row offers itself to the days around it, and each day takes its best
    offer, so the table grows by the width of the window only and later joins
    are by equality.
    """
    offered = daily.withColumn("dia_clima", F.col("dia_transporte")).withColumn("_shift", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days))))
    offered = offered.withColumn("dia_transporte", F.date_add("dia_clima", F.col("_shift")))
    best = F.min_by(F.struct("dia_clima", *WEATHER_COLUMNS), F.struct(F.abs("_shift"), "dia_clima"))
    return offered.groupBy("station_id", "dia_transporte").agg(best.alias("_best")).select("station_id", "dia_transporte", "_best.*")


def fill_weather_gaps(trips: DataFrame, stations: DataFrame, daily: DataFrame, max_days: int = 3) -> DataFrame:
    """Every trip row with its province's weather, from the nearest day where the archive has a gap.

    Adds station_id, dia_clima (the day that the weather is from), estimado
    (whether that is another day) and the weather; all but estimado are null
    for a province without a station or a gap wider than ``max_days``.
    """
    near = stored(nearest_weather(daily.select("station_id", "dia_transporte", *WEATHER_COLUMNS), max_days), "nearest-weather")
    served = trips.join(province_stations(stations), "provincia", "left").join(near, ["station_id", "dia_transporte"], "left")
    estimated = F.when(F.col("dia_clima").isNotNull(), F.col("dia_clima") != F.col("dia_transporte")).alias("estimado")
    return served.select(*trips.columns, "station_id", "dia_clima", estimated, *WEATHER_COLUMNS)


def missing_weather_days(stations: DataFrame, daily: DataFrame, first_day, last_day) -> DataFrame:
    """The longest runs of days between ``first_day`` and ``last_day`` that a station's ``daily`` weather lacks.

    One row per run, with what an archive request needs.  A station's window
    holds one row per day, so the calendar bounds it.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    present = daily.where(F.col("dia_transporte").between(first, last)).select("station_id", "dia_transporte")
    edges = stations.select("station_id", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("dia_transporte"))
    following = F.lead("dia_transporte").over(Window.partitionBy("station_id").orderBy("dia_transporte"))
    runs = present.unionByName(edges).withColumn("_next", following).select(
        "station_id",
        F.date_add("dia_transporte", 1).alias("start_date"),
        F.date_sub("_next", 1).alias("end_date"),
        (F.datediff("_next", "dia_transporte") - 1).alias("dias"),
    )
    found = runs.where(F.col("dias") > 0)
    return stations.select("station_id", "latitude", "longitude", "timezone").join(found, "station_id")


# --- reference SQL (DuckDB) ---------------------------------------------------

_HOURS = "hours AS (" + HOURLY_READINGS_SQL + ")"
_LATEST = """
latest AS (
  SELECT * FROM hours
  QUALIFY (fetched_at, request_id) = max((fetched_at, request_id)) OVER (PARTITION BY station_id, time))
"""
_DAILY = """
SELECT station_id, dia AS dia_transporte,
       CAST(round_even(avg(CAST(temperature_2m AS DECIMAL(24, 10))), 1) AS DOUBLE) AS temp_promedio,
       round_even(max(temperature_2m) * 10, 0) / 10 AS temp_max,
       round_even(min(temperature_2m) * 10, 0) / 10 AS temp_min,
       coalesce(CAST(sum(CAST(precipitation AS DECIMAL(24, 10))) AS DOUBLE), 0.0) AS precipitacion_total
FROM latest GROUP BY station_id, dia
"""

DAILY_WEATHER_SQL = f"WITH {_HOURS}, {_LATEST} {_DAILY}"

CLEAN_WEATHER_SQL = f"""
WITH d AS ({DAILY_WEATHER_SQL})
SELECT dia_transporte, temp_promedio, temp_max, temp_min, precipitacion_total FROM d
WHERE station_id = (SELECT min(station_id) FROM weather_payloads)
"""

JOIN_TRIPS_WEATHER_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}), w AS ({CLEAN_WEATHER_SQL})
SELECT t.*, w.temp_promedio, w.temp_max, w.temp_min, w.precipitacion_total
FROM t LEFT JOIN w USING (dia_transporte)
"""

JOIN_TRIPS_WEATHER_BY_PROVINCE_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
r AS (SELECT * REPLACE ({_sql.province('provincia')} AS provincia) FROM t),
s AS (SELECT provincia, min(station_id) AS station_id FROM stations GROUP BY provincia),
d AS ({DAILY_WEATHER_SQL})
SELECT r.source_file, r.ingested_at, r.dia_transporte, r.nombre_empresa, r.linea, r.tipo_transporte,
       r.jurisdiccion, r.provincia, r.municipio, r.cantidad, s.station_id,
       d.temp_promedio, d.temp_max, d.temp_min, d.precipitacion_total
FROM r LEFT JOIN s ON r.provincia = s.provincia
LEFT JOIN d ON d.station_id = s.station_id AND d.dia_transporte = r.dia_transporte
"""


def temperature_rounding(payloads: DataFrame) -> DataFrame:
    """Per station and day: the unrounded daily temperatures next to the stored one-decimal values."""
    hours = latest_hourly(payloads)
    t = F.col("temperature_2m")
    raw = hours.groupBy("station_id", "dia").agg(
        F.avg(t.cast(_EXACT)).cast("double").alias("media"),
        F.max(t).alias("maxima"),
        F.min(t).alias("minima"),
    )
    return raw.select(
        "station_id",
        F.col("dia").alias("dia_transporte"),
        "media",
        F.bround(F.col("media").cast(_EXACT), 1).cast("double").alias("temp_promedio"),
        "maxima",
        round_half_even("maxima", 1).alias("temp_max"),
        "minima",
        round_half_even("minima", 1).alias("temp_min"),
    )
