"""Statistical views of demand against weather: correlation, regression,
approximate aggregates for very large slices, and a per-mode forecast.

All of them reduce the slice to per-day totals (or sufficient statistics)
with partial aggregation before any result is formed; only fixed-size
summaries reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.preparation import PREPARED_FACT_SQL
from ridelake.operators.reports import HEAT_QUANTILE, HOT_DAY_CEILING, day_totals

APPROX_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def _regression_days(s: DataFrame) -> DataFrame:
    return day_totals(s).where(F.col("lluvia").isNotNull() & F.col("temp_max").isNotNull())


def weather_correlation(s: DataFrame) -> DataFrame:
    """Pearson correlation of daily passengers with daily rain and with maximum temperature.

    Null when there are fewer than two days or a series is constant.
    """
    d = _regression_days(s)
    p, r, t = F.col("pasajeros").cast("double"), F.col("lluvia"), F.col("temp_max")
    agg = d.agg(
        F.count(F.lit(1)).alias("dias"),
        F.corr(p, r).alias("_cr"),
        F.corr(p, t).alias("_ct"),
        (F.min(p) == F.max(p)).alias("_p_const"),
        (F.min(r) == F.max(r)).alias("_r_const"),
        (F.min(t) == F.max(t)).alias("_t_const"),
    )
    few = F.col("dias") < 2
    return agg.select(
        "dias",
        F.when(few | F.col("_p_const") | F.col("_r_const"), F.lit(None).cast("double"))
        .otherwise(F.col("_cr"))
        .alias("corr_lluvia"),
        F.when(few | F.col("_p_const") | F.col("_t_const"), F.lit(None).cast("double"))
        .otherwise(F.col("_ct"))
        .alias("corr_calor"),
    )


REGRESSION_TERMS = ("intercepto", "lluvia", "temp_max", "finde")


def ridership_weather_regression(s: DataFrame) -> DataFrame:
    """Least-squares fit of daily passengers on rain, maximum temperature and weekend.

    The cluster computes the sufficient statistics X'X, X'y and y'y in one
    aggregate over the days; the 4x4 normal equations are solved on the
    driver.  All coefficients are null when the solution is not unique.
    """
    d = _regression_days(s)
    x = [
        F.lit(1.0),
        F.col("lluvia"),
        F.col("temp_max"),
        F.when(F.col("es_finde"), 1.0).otherwise(0.0),
    ]
    y = F.col("pasajeros").cast("double")
    sums = []
    for i in range(4):
        for j in range(i, 4):
            sums.append(F.sum(x[i] * x[j]).alias(f"xx_{i}{j}"))
        sums.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    sums += [F.sum(y * y).alias("yy"), F.sum(y).alias("sy"), F.count(F.lit(1)).alias("n")]
    row = d.agg(*sums).first()
    coefs: list[float | None] = [None] * 4
    r2: float | None = None
    n = row["n"]
    if n:
        xtx = np.zeros((4, 4))
        for i in range(4):
            for j in range(i, 4):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}{j}"]
        xty = np.array([row[f"xy_{i}"] for i in range(4)])
        if np.linalg.matrix_rank(xtx) == 4:
            b = np.linalg.solve(xtx, xty)
            coefs = [float(v) for v in b]
            sst = row["yy"] - row["sy"] ** 2 / n
            sse = row["yy"] - 2 * b @ xty + b @ xtx @ b
            r2 = float(1.0 - sse / sst) if sst > 0 else None
    rows = list(zip(REGRESSION_TERMS, coefs)) + [("r2", r2)]
    spark = s.sparkSession
    return spark.createDataFrame(rows, "term string, coef double")


def approx_heat_threshold(
    s: DataFrame, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Heat threshold with approximate quantiles, for slices with very many days.

    30 when a day exceeds 30; otherwise the 80th percentile interpolated
    between the approximate order statistics next to its position, so the
    result stays within the neighbouring exact quantiles.  One count (a
    number) is taken first to place the order statistics.
    """
    days = day_totals(s).where(F.col("temp_max").isNotNull()).select("temp_max")
    head = days.agg(F.count(F.lit(1)).alias("n"), F.max("temp_max").alias("peak")).first()
    n, peak = head["n"], head["peak"]
    spark = s.sparkSession
    if not n:
        value = None
    elif peak > HOT_DAY_CEILING:
        value = HOT_DAY_CEILING
    else:
        pos = HEAT_QUANTILE * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        frac = pos - lo
        pct = [min(1.0, (k + 0.5) / n) for k in (lo, hi)]
        lo_v, hi_v = days.agg(
            F.percentile_approx("temp_max", pct, accuracy).alias("q")
        ).first()["q"]
        value = float(lo_v + (hi_v - lo_v) * frac)
    return spark.createDataFrame([(value,)], "umbral_calor double")


def approx_active_lines(prepared: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct active lines per month and repaired province (HyperLogLog++)."""
    return prepared.groupBy(
        F.trunc("dia_transporte", "month").alias("mes"), "provincia"
    ).agg(F.approx_count_distinct("linea", rsd).alias("lineas"))


FORECAST_DAYS = 7
FORECAST_WEEKS = 4


def demand_forecast(
    s: DataFrame, horizon: int = FORECAST_DAYS, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecast daily passengers per mode for the ``horizon`` days after the last day.

    Each future day gets the mean of the mode's daily totals on the same
    weekday over the last ``weeks`` weeks, with their standard deviation and
    the number of days behind it.  The weather of those weeks is taken out and
    the usual weather put in: rain changes a mode's passengers by a factor
    learnt over its whole history, totals of rainy weeks are divided by it,
    and the forecast expects rain as often as the calendar month has had it.
    Daily totals are aggregated first, so only days x modes rows are left
    when the weekday profile is built.
    """
    daily = (
        s.where(F.col("tipo_transporte").isNotNull())
        .groupBy("tipo_transporte", "dia_transporte")
        .agg(F.sum("cantidad").alias("total"), (F.coalesce(F.max("precipitacion_total"), F.lit(0.0)) > 0).alias("rain"))
    )
    # Rain's factor: rainy over dry days of the same weekday, averaged over weekdays; 1 without both.
    per_weekday = daily.groupBy("tipo_transporte", F.weekday("dia_transporte").alias("wd")).agg(
        F.avg(F.when(F.col("rain"), F.col("total"))).alias("wet"), F.avg(F.when(~F.col("rain"), F.col("total"))).alias("dry")
    )
    factors = per_weekday.groupBy("tipo_transporte").agg(
        F.coalesce(F.avg(F.when((F.col("dry") > 0) & (F.col("wet") > 0), F.col("wet") / F.col("dry"))), F.lit(1.0)).alias("efecto_lluvia")
    )
    usual = daily.groupBy(F.month("dia_transporte").alias("month")).agg(F.avg(F.col("rain").cast("int")).alias("chance"))
    last = daily.agg(F.max("dia_transporte")).scalar()
    recent = daily.where(F.col("dia_transporte") > F.date_sub(last, 7 * weeks)).join(factors, "tipo_transporte")
    recent = recent.withColumn("total", F.when(F.col("rain"), F.col("total") / F.col("efecto_lluvia")).otherwise(F.col("total")))
    profile = recent.groupBy("tipo_transporte", F.weekday("dia_transporte").alias("wd")).agg(
        F.avg("total").alias("pronostico"),
        F.stddev_samp("total").alias("desvio"),
        F.count(F.lit(1)).alias("dias_base"),
    )
    offsets = F.sequence(F.lit(1), F.lit(horizon))
    modes = daily.select("tipo_transporte").distinct()
    future = modes.select(
        "tipo_transporte", F.explode(offsets).alias("h")
    ).withColumn("dia_transporte", F.date_add(last, F.col("h")))
    future = future.withColumn("wd", F.weekday("dia_transporte"))
    future = future.withColumn("month", F.month("dia_transporte")).join(usual, "month", "left").join(factors, "tipo_transporte")
    weather = 1 + F.coalesce("chance", F.lit(0.0)) * (F.col("efecto_lluvia") - 1)
    return future.join(profile, ["tipo_transporte", "wd"], "left").select(
        "tipo_transporte",
        "dia_transporte",
        F.col("h").alias("horizonte"),
        F.coalesce(F.col("pronostico") * weather, F.lit(0.0)).alias("pronostico"),
        "desvio",
        "efecto_lluvia",
        F.coalesce("dias_base", F.lit(0)).cast("bigint").alias("dias_base"),
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

WEATHER_CORRELATION_SQL = """
WITH p AS (""" + PREPARED_FACT_SQL + """),
d AS (SELECT dia_transporte, sum(cantidad)::DOUBLE AS pasajeros,
             CASE WHEN min(precipitacion_total) = max(precipitacion_total) THEN max(precipitacion_total)
                  ELSE avg(precipitacion_total) END AS lluvia,
             CASE WHEN min(temp_max) = max(temp_max) THEN max(temp_max) ELSE avg(temp_max) END AS temp_max
      FROM p GROUP BY dia_transporte),
k AS (SELECT * FROM d WHERE lluvia IS NOT NULL AND temp_max IS NOT NULL)
SELECT count(*) AS dias,
       CASE WHEN count(*) < 2 OR min(pasajeros) = max(pasajeros) OR min(lluvia) = max(lluvia) THEN NULL
            ELSE corr(pasajeros, lluvia) END AS corr_lluvia,
       CASE WHEN count(*) < 2 OR min(pasajeros) = max(pasajeros) OR min(temp_max) = max(temp_max) THEN NULL
            ELSE corr(pasajeros, temp_max) END AS corr_calor
FROM k
"""

APPROX_ACTIVE_LINES_SQL = """
WITH p AS (""" + PREPARED_FACT_SQL + """)
SELECT date_trunc('month', dia_transporte)::DATE AS mes, provincia, count(DISTINCT linea) AS lineas
FROM p GROUP BY ALL
"""
