"""Row-count audit of a ridership batch and validation of the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import null_if_token, parse_dayfirst_date
from ridelake.functions import sql_text as _sql
from ridelake.operators.cleaning import CLEAN_TRIPS_SQL, DEDUPE_RIDERSHIP_LATEST_SQL
from ridelake.operators.weather import CLEAN_WEATHER_SQL
from ridelake.schemas import FACT_COLUMNS, TRIP_COLUMNS, WEATHER_COLUMNS


def row_count_audit(raw: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """One metrics row of counts at each cleaning stage of a ridership batch.

    The batch's rows are counted per day (by missing count and boat) first, so
    only one row per day meets the weather.
    """
    day = parse_dayfirst_date(null_if_token(F.col("DIA_TRANSPORTE")))
    flags = raw.select(
        day.alias("dia_transporte"),
        null_if_token(F.col("CANTIDAD")).isNull().alias("null_count"),
        F.coalesce(null_if_token(F.col("TIPO_TRANSPORTE")).rlike("(?iu)lancha"), F.lit(False)).alias(
            "boat"
        ),
    )
    days = weather_daily.select("dia_transporte", F.lit(True).alias("has_weather"))
    counts = flags.groupBy("dia_transporte").agg(F.count(F.lit(1)).alias("n"), F.count_if("null_count").alias("nulls"), F.count_if("boat").alias("boats"))
    per_day = counts.join(days, "dia_transporte", "left")
    clean = F.col("dia_transporte").isNotNull()
    total = lambda n, where: F.coalesce(F.sum(F.when(where, F.col(n))), F.lit(0).cast("bigint"))
    out = per_day.agg(
        total("n", F.lit(True)).alias("rows_read"),
        total("n", clean).alias("rows_clean"),
        total("nulls", clean).alias("rows_null_count"),
        total("boats", clean).alias("rows_boat"),
        total("n", clean & F.col("has_weather").isNull()).alias("rows_without_weather"),
    )
    return out.select(
        "rows_read",
        "rows_clean",
        (F.col("rows_read") - F.col("rows_clean")).alias("rows_bad_date"),
        "rows_null_count",
        "rows_boat",
        "rows_without_weather",
    )


def fact_quality_checks(fact: DataFrame) -> DataFrame:
    """One row per rule with the number of rows (or days) of the fact table that break it.

    Row rules come from one aggregate, the per-day weather agreement from a
    per-day aggregate and repeated rows from a full-row count; all three use
    map-side combine, so no rule gathers rows in one task.
    """
    tmin, tmax, tavg = F.col("temp_min"), F.col("temp_max"), F.col("temp_promedio")
    all_temps = tmin.isNotNull() & tmax.isNotNull() & tavg.isNotNull()
    incoherent = all_temps & ((tmin > tmax) | (tavg < tmin) | (tavg > tmax))
    day = F.col("dia_transporte")
    rows = fact.agg(
        F.count_if(F.col("cantidad") < 0).alias("cantidad_negativa"),
        F.count_if(F.col("precipitacion_total").isNull()).alias("sin_clima"),
        F.count_if(incoherent).alias("temp_incoherente"),
        F.count_if((day < F.lit("2000-01-01").cast("date")) | (day > F.lit("2099-12-31").cast("date"))).alias(
            "dia_fuera_de_rango"
        ),
        F.count(F.lit(1)).alias("_rows"),
    )
    disagree = None
    per_day = []
    for c in WEATHER_COLUMNS:
        per_day += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_n_{c}"),
        ]
    days = fact.groupBy("dia_transporte").agg(F.count(F.lit(1)).alias("_rows"), *per_day)
    for c in WEATHER_COLUMNS:
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("_rows"))
        )
        disagree = differs if disagree is None else (disagree | differs)
    variable_days = days.agg(F.count_if(disagree).alias("clima_variable"))
    distinct_rows = fact.select(*FACT_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    found = {
        "cantidad_negativa": F.col("cantidad_negativa"),
        "sin_clima": F.col("sin_clima"),
        "temp_incoherente": F.col("temp_incoherente"),
        "clima_variable": variable_days.scalar(),
        "filas_repetidas": F.col("_rows") - distinct_rows.scalar(),
        "dia_fuera_de_rango": F.col("dia_fuera_de_rango"),
    }
    one = rows.withColumns({name: F.coalesce(value, F.lit(0)).cast("bigint") for name, value in found.items()})
    return one.select(F.inline(F.array(*[F.struct(F.lit(name).alias("chequeo"), F.col(name).alias("fallos")) for name in found])))


def reconcile_days(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per day, how the stored fact rows differ from the delivered ones.

    Both sides are counted per distinct row first, so copies collapse before
    the shuffle and each stored copy pairs with one delivered copy at most.
    The result needs no labels, so a digest of them stands for them there.
    """
    labels = F.to_json(F.struct(*[c for c in TRIP_COLUMNS if c not in ("dia_transporte", "cantidad")]))
    row = ["dia_transporte", "cantidad", F.unhex(F.md5(labels.cast("binary"))).alias("_labels")]
    sides = stored.select(*row, F.lit(1).alias("_s"), F.lit(0).alias("_d")).unionByName(
        delivered.select(*row, F.lit(0).alias("_s"), F.lit(1).alias("_d"))
    )
    rows = sides.groupBy("dia_transporte", "cantidad", "_labels").agg(F.sum("_s").alias("_s"), F.sum("_d").alias("_d"))
    s, d = F.col("_s"), F.col("_d")
    return rows.groupBy("dia_transporte").agg(
        F.sum(s).alias("filas_tabla"),
        F.sum(d).alias("filas_entrega"),
        F.sum(F.greatest(d - s, F.lit(0))).alias("faltan"),
        F.sum(F.greatest(s - d, F.lit(0))).alias("sobran"),
        F.coalesce(F.sum(F.col("cantidad") * (d - s)), F.lit(0)).alias("diferencia"),
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

FACT_QUALITY_CHECKS_SQL = """
WITH r AS (
  SELECT count(*) FILTER (WHERE cantidad < 0) AS cantidad_negativa,
         count(*) FILTER (WHERE precipitacion_total IS NULL) AS sin_clima,
         count(*) FILTER (WHERE temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_promedio IS NOT NULL
                          AND (temp_min > temp_max OR temp_promedio < temp_min OR temp_promedio > temp_max))
           AS temp_incoherente,
         count(*) FILTER (WHERE dia_transporte < DATE '2000-01-01' OR dia_transporte > DATE '2099-12-31')
           AS dia_fuera_de_rango,
         count(*) AS n
  FROM ridership_fact),
v AS (SELECT count(*) AS clima_variable FROM (
        SELECT dia_transporte FROM ridership_fact GROUP BY dia_transporte
        HAVING count(DISTINCT (temp_promedio, temp_max, temp_min, precipitacion_total)) > 1)),
u AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ridership_fact))
SELECT 'cantidad_negativa' AS chequeo, cantidad_negativa AS fallos FROM r
UNION ALL SELECT 'sin_clima', sin_clima FROM r
UNION ALL SELECT 'temp_incoherente', temp_incoherente FROM r
UNION ALL SELECT 'clima_variable', clima_variable FROM v
UNION ALL SELECT 'filas_repetidas', r.n - u.distinct_rows FROM r, u
UNION ALL SELECT 'dia_fuera_de_rango', dia_fuera_de_rango FROM r
"""

ROW_COUNT_AUDIT_SQL = f"""
WITH r AS (SELECT {_sql.dayfirst_date(_sql.null_token('DIA_TRANSPORTE'))} AS dia_transporte,
                  ({_sql.null_token('CANTIDAD')}) IS NULL AS null_count,
                  coalesce(regexp_matches({_sql.null_token('TIPO_TRANSPORTE')}, 'lancha', 'i'), false) AS boat
           FROM ridership_raw),
w AS ({CLEAN_WEATHER_SQL})
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE r.dia_transporte IS NOT NULL) AS rows_clean,
       count(*) FILTER (WHERE r.dia_transporte IS NULL) AS rows_bad_date,
       count(*) FILTER (WHERE r.dia_transporte IS NOT NULL AND null_count) AS rows_null_count,
       count(*) FILTER (WHERE r.dia_transporte IS NOT NULL AND boat) AS rows_boat,
       count(*) FILTER (WHERE r.dia_transporte IS NOT NULL AND w.dia_transporte IS NULL) AS rows_without_weather
FROM r LEFT JOIN w ON r.dia_transporte = w.dia_transporte
"""

_LATEST_TRIPS = CLEAN_TRIPS_SQL.replace("FROM ridership_raw", f"FROM ({DEDUPE_RIDERSHIP_LATEST_SQL})")

RECONCILE_DAYS_SQL = f"""
WITH u AS (SELECT {", ".join(TRIP_COLUMNS)}, 1 AS s, 0 AS d FROM ridership_fact
           UNION ALL SELECT {", ".join(TRIP_COLUMNS)}, 0, 1 FROM ({_LATEST_TRIPS})),
g AS (SELECT {", ".join(TRIP_COLUMNS)}, sum(s) AS s, sum(d) AS d FROM u GROUP BY {", ".join(TRIP_COLUMNS)})
SELECT dia_transporte, CAST(sum(s) AS BIGINT) AS filas_tabla, CAST(sum(d) AS BIGINT) AS filas_entrega,
       CAST(sum(greatest(d - s, 0)) AS BIGINT) AS faltan, CAST(sum(greatest(s - d, 0)) AS BIGINT) AS sobran,
       CAST(coalesce(sum(cantidad * (d - s)), 0) AS BIGINT) AS diferencia
FROM g GROUP BY dia_transporte
"""
