"""Dashboard reports over a slice of the prepared fact table.

Every report aggregates first (per day, per day and mode, or per operator),
so the shuffles move partial aggregates and later steps work on at most
days x modes rows.  Reports accept grouping columns ``by`` so the same logic
yields one row per slice or one row per province at once.  The heat
threshold that each day is compared with is a window aggregate over the
group's days, so days are aggregated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridelake.functions import WEEKDAY_LABELS_ES, percent_change, rain_label, stable_mean
from ridelake.operators.preparation import PREPARED_FACT_SQL
from ridelake.operators.ranking import number_rows

HOT_DAY_CEILING = 30.0
HEAT_QUANTILE = 0.8
TREND_ROWS = 7
TOP_K = 10
NO_LEADER = "Sin Datos"
_SLICE = "_slice"

# Pivot column names for '1-Lunes' .. '7-Domingo' (ASCII, Monday first).
WEEKDAY_COLUMNS = ("Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo")


def _num(name: str) -> Column:
    """A double column with NaN read as missing."""
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def _group(df: DataFrame, by: list[str]):
    return df.groupBy(*by)


def _rows_in(s: DataFrame) -> Column | None:
    """How many records a row of ``s`` stands for; None when each row is one."""
    return F.col("registros") if "registros" in s.columns else None


def day_totals(s: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per group and day: passengers, mean rain, mean max temperature and weekend flag."""
    by = list(by)
    return s.groupBy(*by, "dia_transporte", "es_finde").agg(
        F.sum("cantidad").alias("pasajeros"),
        stable_mean(_num("precipitacion_total"), _rows_in(s)).alias("lluvia"),
        stable_mean(_num("temp_max"), _rows_in(s)).alias("temp_max"),
    )


def daily_totals(s: DataFrame) -> DataFrame:
    """Per day of the slice: total passengers, the day's rain and maximum temperature."""
    return day_totals(s).select("dia_transporte", "pasajeros", "lluvia", "temp_max")


def _threshold_expr(t: Column) -> Column:
    return F.when(F.max(t) > HOT_DAY_CEILING, F.lit(HOT_DAY_CEILING)).otherwise(
        F.percentile(t, F.lit(HEAT_QUANTILE))
    )


def heat_threshold_of(days: DataFrame, by: list[str] = ()) -> DataFrame:
    """Hot-day threshold per group over daily maximum temperatures.

    30 when any day is above 30; otherwise the exact, linearly interpolated
    80th percentile of the days' maxima.  Days are few (one row per day), so
    the exact percentile's buffer stays small.
    """
    return _group(days, list(by)).agg(_threshold_expr(F.col("temp_max")).alias("umbral_calor"))


def impact_stats(days: DataFrame, by: list[str], *others: Column) -> DataFrame:
    """Rain, heat and weekend means per group from per-day totals, and ``others``, further aggregates.

    The threshold is a window aggregate over the group's days, so the days
    are aggregated once; the group's days share one partition, and the
    aggregate after the window reuses that partitioning.  A group holds one
    row per day, so the window's partition is bounded by the calendar.
    """
    by = list(by)
    if not by:
        days = days.withColumn(_SLICE, F.lit(0))
    keys = by or [_SLICE]
    t = F.col("temp_max")
    w = Window.partitionBy(*keys)
    threshold = F.when(F.max(t).over(w) > HOT_DAY_CEILING, F.lit(HOT_DAY_CEILING)).otherwise(
        F.percentile(t, F.lit(HEAT_QUANTILE)).over(w)
    )
    d = days.withColumn("umbral_calor", threshold)
    p, u = F.col("pasajeros"), F.col("umbral_calor")
    stats = d.groupBy(*by).agg(
        F.avg(F.when(F.col("lluvia") > 0, p)).alias("d_lluvia"),
        F.avg(F.when(F.col("lluvia") == 0, p)).alias("d_seco"),
        F.first(u, ignorenulls=True).alias("umbral_calor"),
        F.avg(F.when(t >= u, p)).alias("d_calor"),
        F.avg(F.when(t < u, p)).alias("d_fresco"),
        F.avg(F.when(F.col("es_finde"), p)).alias("p_fin"),
        F.avg(F.when(~F.col("es_finde"), p)).alias("p_lab"),
        *others,
    )
    stats = stats.withColumns(
        {
            "imp_lluvia": percent_change("d_lluvia", "d_seco"),
            "imp_calor": percent_change("d_calor", "d_fresco"),
            "imp_finde": percent_change("p_fin", "p_lab"),
        }
    )
    return stats


def rain_impact(s: DataFrame) -> DataFrame:
    """Mean daily passengers on rainy and dry days and the change of rainy from dry, in %."""
    return impact_stats(day_totals(s), []).select("d_lluvia", "d_seco", "imp_lluvia")


def heat_threshold(s: DataFrame) -> DataFrame:
    """One row: the slice's hot-day threshold."""
    return heat_threshold_of(day_totals(s), [])


def heat_impact(s: DataFrame) -> DataFrame:
    """Mean daily passengers on hot and cool days against the threshold, and the change in %."""
    return impact_stats(day_totals(s), []).select(
        "umbral_calor", "d_calor", "d_fresco", "imp_calor"
    )


def weekend_impact(s: DataFrame) -> DataFrame:
    """Mean daily passengers on weekends and weekdays, and the change of weekends in %."""
    return impact_stats(day_totals(s), []).select("p_fin", "p_lab", "imp_finde")


def operator_totals(s: DataFrame, by: list[str] = ()) -> DataFrame:
    """Passengers per operator (and per group)."""
    return s.groupBy(*by, "nombre_empresa").agg(F.sum("cantidad").alias("cantidad"))


def _leader_stats(s: DataFrame, by: list[str]) -> DataFrame:
    """Leading operator (largest total, ties to the smallest name), its total and share."""
    by = list(by)
    ops = operator_totals(s, by)
    rank_key = F.struct(-F.col("cantidad"), F.col("nombre_empresa"))
    agg = _group(ops, by).agg(
        F.min_by("nombre_empresa", rank_key).alias("top_empresa"),
        F.max("cantidad").alias("pasajeros_top"),
        F.sum("cantidad").alias("_total"),
    )
    agg = agg.withColumns(
        {
            "top_empresa": F.coalesce("top_empresa", F.lit(NO_LEADER)),
            "pasajeros_top": F.coalesce("pasajeros_top", F.lit(0).cast("bigint")),
        }
    )
    return agg.withColumn(
        "cuota",
        F.when(F.col("_total") > 0, F.col("pasajeros_top") / F.col("_total") * 100.0).otherwise(
            F.lit(0.0)
        ),
    ).drop("_total")


def leading_operator(s: DataFrame) -> DataFrame:
    """The operator carrying the most passengers, and its total; 'Sin Datos' and 0 when empty."""
    return _leader_stats(s, []).select("top_empresa", "pasajeros_top")


def leader_market_share(s: DataFrame) -> DataFrame:
    """The leader's passengers as a percentage of the slice's passengers."""
    return _leader_stats(s, []).select("cuota")


def _tag(c: str) -> Column:
    return F.when(F.col(c) < 0, F.lit("neg")).otherwise(F.lit("pos"))


KPI_COLUMNS = (
    "d_lluvia",
    "imp_lluvia",
    "tag_lluvia",
    "umbral_calor",
    "d_calor",
    "imp_calor",
    "tag_calor",
    "p_fin",
    "imp_finde",
    "tag_finde",
    "top_empresa",
    "pasajeros_top",
    "cuota",
)


def kpis(s: DataFrame, by: list[str] = (), operators: DataFrame | None = None) -> DataFrame:
    """The four headline indicators per group (one row when ``by`` is empty).

    ``operators`` may hold the same slice summed by operator, when ``s`` is summed by day.

    The day statistics and the operator leader are two aggregates of the
    slice; they meet in one join on the grouping columns.  Without grouping
    columns both are single-row global aggregates (present even for an empty
    slice), paired through a constant key.
    """
    by = list(by)
    stats = impact_stats(day_totals(s, by), by)
    leader = _leader_stats(s if operators is None else operators, by)
    if by:
        out = stats.join(leader, by, "inner")
    else:
        one = F.lit(0)
        out = stats.withColumn(_SLICE, one).join(leader.withColumn(_SLICE, one), _SLICE)
    out = out.withColumns(
        {
            "d_lluvia": F.coalesce("d_lluvia", F.lit(0.0)),
            "d_calor": F.coalesce("d_calor", F.lit(0.0)),
            "p_fin": F.coalesce("p_fin", F.lit(0.0)),
            "tag_lluvia": _tag("imp_lluvia"),
            "tag_calor": _tag("imp_calor"),
            "tag_finde": _tag("imp_finde"),
        }
    )
    return out.select(*by, *KPI_COLUMNS)


def kpi_summary(s: DataFrame, operators: DataFrame | None = None) -> DataFrame:
    """The slice's four headline indicators in one row."""
    return kpis(s, [], operators)


def kpi_by_province(s: DataFrame, operators: DataFrame | None = None) -> DataFrame:
    """The headline indicators for every province, each on its own rows."""
    return kpis(s, ["provincia"], operators)


def _with_mode(s: DataFrame) -> DataFrame:
    return s.where(F.col("tipo_transporte").isNotNull())


def daily_by_mode(s: DataFrame, by: list[str] = ()) -> DataFrame:
    """Passenger totals per day and (non-null) transport mode."""
    return (
        _with_mode(s)
        .groupBy(*by, "dia_transporte", "tipo_transporte")
        .agg(F.sum("cantidad").alias("cantidad"))
    )


def trailing_days(by: list[str] = (), rows: int = TREND_ROWS) -> WindowSpec:
    """A mode's last ``rows`` days present, up to and including the row's own."""
    return Window.partitionBy(*by, "tipo_transporte").orderBy("dia_transporte").rowsBetween(-(rows - 1), Window.currentRow)


def trend_of(days: DataFrame, by: list[str] = (), rows: int = TREND_ROWS) -> DataFrame:
    """``days``, one row per day and mode (and group), with the trailing mean of the last ``rows`` totals present.

    The frame counts rows, not calendar days, so it reaches across missing
    days.  Each mode's window holds one row per day of that mode.
    """
    return days.withColumn("tendencia", F.avg("cantidad").over(trailing_days(by, rows)))


def rolling_trend(s: DataFrame, rows: int = TREND_ROWS, by: list[str] = ()) -> DataFrame:
    """Passengers per day and mode (and group) with their trailing mean."""
    return trend_of(daily_by_mode(s, by), by, rows)


def mode_weather_mean(s: DataFrame, by: list[str] = ()) -> DataFrame:
    """Mean passengers per record by mode on rainy and dry days (missing rain is dry)."""
    records = _rows_in(s)
    mean = F.avg("cantidad") if records is None else F.sum("cantidad") / F.sum(records)
    return (
        _with_mode(s)
        .groupBy(*by, "tipo_transporte", rain_label("precipitacion_total").alias("clima"))
        .agg(mean.alias("cantidad"))
    )


def _mode_days(s: DataFrame, by: list[str]) -> DataFrame:
    return (
        _with_mode(s)
        .groupBy(*by, "dia_transporte", "dia_semana_es", "tipo_transporte")
        .agg(F.sum("cantidad").alias("total"))
    )


def weekday_profile(s: DataFrame) -> DataFrame:
    """Mean daily passengers per weekday label and mode; days without rows are not zeros."""
    return (
        _mode_days(s, [])
        .groupBy("dia_semana_es", "tipo_transporte")
        .agg(F.avg("total").alias("cantidad"))
    )


def weekday_pivot(s: DataFrame, by: list[str] = ()) -> DataFrame:
    """Mode by weekday matrix of mean daily passengers, 0.0 in empty cells, seven columns."""
    by = list(by)
    days = _mode_days(s, by)
    cells = [
        F.coalesce(
            F.avg(F.when(F.col("dia_semana_es") == label, F.col("total"))), F.lit(0.0)
        ).alias(name)
        for label, name in zip(WEEKDAY_LABELS_ES, WEEKDAY_COLUMNS)
    ]
    return days.groupBy(*by, "tipo_transporte").agg(*cells)


def weekday_pivot_by_province(s: DataFrame) -> DataFrame:
    """The mode by weekday matrix for every province."""
    return weekday_pivot(s, ["provincia"])


def top_operators(s: DataFrame, k: int = TOP_K, by: list[str] = ()) -> DataFrame:
    """The ``k`` operators with the most passengers (of each group); ties by name; ``posicion`` 1 is the largest.

    Without groups, ``limit`` after ``orderBy`` plans as a top-k and the
    numbering window sees at most ``k`` rows.  With groups, the rank filter
    lets Spark cut each group to ``k`` rows per task before the shuffle.
    """
    order = [F.desc("cantidad"), F.asc("nombre_empresa")]
    top = operator_totals(s, by)
    if not by:
        top = top.orderBy(*order).limit(k)
    ranked = top.withColumn("posicion", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("posicion") <= k) if by else ranked


def operator_market_share(s: DataFrame) -> DataFrame:
    """Every operator's total, share of the slice in % and rank (no shared positions)."""
    ops = operator_totals(s)
    total = s.agg(F.sum("cantidad").alias("t")).scalar()
    ops = ops.withColumn(
        "cuota",
        F.when(total > 0, F.col("cantidad") / total * 100.0).otherwise(F.lit(0.0)),
    )
    return number_rows(ops, [F.desc("cantidad"), F.asc("nombre_empresa")], "posicion")


def top_lines_per_mode(s: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest lines of each mode, ties by line; a per-group top-k.

    The rank filter lets Spark insert a group limit before the shuffle, so
    each mode's candidates are cut to ``k`` per task first.
    """
    lines = (
        _with_mode(s)
        .groupBy("tipo_transporte", "linea")
        .agg(F.sum("cantidad").alias("cantidad"))
    )
    w = Window.partitionBy("tipo_transporte").orderBy(F.desc("cantidad"), F.asc("linea"))
    return lines.withColumn("posicion", F.row_number().over(w)).where(F.col("posicion") <= k)


def rain_impact_by_mode(s: DataFrame) -> DataFrame:
    """Rain impact on daily passengers, separately for each mode."""
    days = (
        _with_mode(s)
        .groupBy("tipo_transporte", "dia_transporte")
        .agg(
            F.sum("cantidad").alias("pasajeros"),
            stable_mean(_num("precipitacion_total")).alias("lluvia"),
        )
    )
    p = F.col("pasajeros")
    out = days.groupBy("tipo_transporte").agg(
        F.avg(F.when(F.col("lluvia") > 0, p)).alias("d_lluvia"),
        F.avg(F.when(F.col("lluvia") == 0, p)).alias("d_seco"),
    )
    return out.withColumn("imp_lluvia", percent_change("d_lluvia", "d_seco"))


def province_mode_monthly(prepared: DataFrame) -> DataFrame:
    """Monthly passengers, active days and rows by repaired province and mode."""
    return (
        _with_mode(prepared)
        .groupBy(
            F.trunc("dia_transporte", "month").alias("mes"), "provincia", "tipo_transporte"
        )
        .agg(
            F.sum("cantidad").alias("pasajeros"),
            F.countDistinct("dia_transporte").alias("dias"),
            F.count(F.lit(1)).alias("registros"),
        )
    )


def date_bounds(prepared: DataFrame) -> DataFrame:
    """First and last day of the prepared, unfiltered data."""
    return prepared.agg(
        F.min("dia_transporte").alias("min_date"), F.max("dia_transporte").alias("max_date")
    )


def dimension_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, numbered in code-point order as ``orden``."""
    values = df.select(column).distinct().where(F.col(column).isNotNull())
    return number_rows(values, [F.asc(column)], "orden")


def province_values(prepared: DataFrame) -> DataFrame:
    """Repaired provinces offered for slicing, in sorted order."""
    return dimension_values(prepared, "provincia")


def jurisdiction_values(prepared: DataFrame, provincia: str = "Buenos Aires") -> DataFrame:
    """Repaired jurisdictions offered within ``provincia``, in sorted order."""
    return dimension_values(prepared.where(F.col("provincia") == provincia), "jurisdiccion")


# --- reference SQL (DuckDB) over the whole prepared table ---------------------

_P = f"prepared AS ({PREPARED_FACT_SQL})"
_DAYS = (
    "days AS (SELECT dia_transporte, any_value(es_finde) AS es_finde, "
    "CAST(sum(cantidad) AS BIGINT) AS pasajeros, "
    "CASE WHEN min(precipitacion_total) = max(precipitacion_total) THEN max(precipitacion_total) "
    "ELSE avg(precipitacion_total) END AS lluvia, "
    "CASE WHEN min(temp_max) = max(temp_max) THEN max(temp_max) ELSE avg(temp_max) END AS temp_max "
    "FROM prepared GROUP BY dia_transporte)"
)
_THRESHOLD = (
    "thr AS (SELECT CASE WHEN max(temp_max) > 30 THEN 30.0 "
    "ELSE quantile_cont(temp_max, 0.8) END AS umbral_calor FROM days)"
)


def _pct(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NOT NULL AND {b} > 0 THEN ({a} - {b}) / {b} * 100 ELSE 0.0 END"


DAILY_TOTALS_SQL = f"WITH {_P}, {_DAYS} SELECT dia_transporte, pasajeros, lluvia, temp_max FROM days"

RAIN_IMPACT_SQL = f"""
WITH {_P}, {_DAYS},
m AS (SELECT avg(pasajeros) FILTER (WHERE lluvia > 0) AS d_lluvia,
             avg(pasajeros) FILTER (WHERE lluvia = 0) AS d_seco FROM days)
SELECT d_lluvia, d_seco, {_pct('d_lluvia', 'd_seco')} AS imp_lluvia FROM m
"""

HEAT_THRESHOLD_SQL = f"WITH {_P}, {_DAYS}, {_THRESHOLD} SELECT umbral_calor FROM thr"

HEAT_IMPACT_SQL = f"""
WITH {_P}, {_DAYS}, {_THRESHOLD},
m AS (SELECT any_value(thr.umbral_calor) AS umbral_calor,
             avg(pasajeros) FILTER (WHERE temp_max >= thr.umbral_calor) AS d_calor,
             avg(pasajeros) FILTER (WHERE temp_max < thr.umbral_calor) AS d_fresco
      FROM days, thr)
SELECT umbral_calor, d_calor, d_fresco, {_pct('d_calor', 'd_fresco')} AS imp_calor FROM m
"""

WEEKEND_IMPACT_SQL = f"""
WITH {_P}, {_DAYS},
m AS (SELECT avg(pasajeros) FILTER (WHERE es_finde) AS p_fin,
             avg(pasajeros) FILTER (WHERE NOT es_finde) AS p_lab FROM days)
SELECT p_fin, p_lab, {_pct('p_fin', 'p_lab')} AS imp_finde FROM m
"""

_OPS = "ops AS (SELECT nombre_empresa, CAST(sum(cantidad) AS BIGINT) AS cantidad FROM prepared GROUP BY nombre_empresa)"
_LEADER = (
    "leader AS (SELECT coalesce((SELECT nombre_empresa FROM ops ORDER BY cantidad DESC, nombre_empresa LIMIT 1), "
    "'Sin Datos') AS top_empresa, coalesce((SELECT max(cantidad) FROM ops), 0) AS pasajeros_top, "
    "(SELECT sum(cantidad) FROM prepared) AS total)"
)

LEADING_OPERATOR_SQL = f"WITH {_P}, {_OPS}, {_LEADER} SELECT top_empresa, pasajeros_top FROM leader"

LEADER_MARKET_SHARE_SQL = (
    f"WITH {_P}, {_OPS}, {_LEADER} SELECT CASE WHEN total > 0 THEN pasajeros_top / total * 100 "
    "ELSE 0.0 END AS cuota FROM leader"
)

DAILY_BY_MODE_SQL = f"""
WITH {_P} SELECT dia_transporte, tipo_transporte, CAST(sum(cantidad) AS BIGINT) AS cantidad
FROM prepared WHERE tipo_transporte IS NOT NULL GROUP BY ALL
"""

MODE_WEATHER_MEAN_SQL = f"""
WITH {_P} SELECT tipo_transporte,
       CASE WHEN precipitacion_total > 0 AND NOT isnan(precipitacion_total) THEN 'Lluvia' ELSE 'Seco' END AS clima,
       avg(cantidad) AS cantidad
FROM prepared WHERE tipo_transporte IS NOT NULL GROUP BY ALL
"""

_MODE_DAYS = (
    "md AS (SELECT dia_transporte, dia_semana_es, tipo_transporte, sum(cantidad) AS total "
    "FROM prepared WHERE tipo_transporte IS NOT NULL GROUP BY ALL)"
)

WEEKDAY_PROFILE_SQL = f"""
WITH {_P}, {_MODE_DAYS}
SELECT dia_semana_es, tipo_transporte, avg(total) AS cantidad FROM md GROUP BY ALL
"""

_PIVOT_CELLS = ", ".join(
    f"coalesce(avg(total) FILTER (WHERE dia_semana_es = '{label}'), 0.0) AS {name}"
    for label, name in zip(WEEKDAY_LABELS_ES, WEEKDAY_COLUMNS)
)

WEEKDAY_PIVOT_SQL = f"WITH {_P}, {_MODE_DAYS} SELECT tipo_transporte, {_PIVOT_CELLS} FROM md GROUP BY ALL"

WEEKDAY_PIVOT_BY_PROVINCE_SQL = f"""
WITH {_P},
md AS (SELECT provincia, dia_transporte, dia_semana_es, tipo_transporte, sum(cantidad) AS total
       FROM prepared WHERE tipo_transporte IS NOT NULL GROUP BY ALL)
SELECT provincia, tipo_transporte, {_PIVOT_CELLS} FROM md GROUP BY ALL
"""

ROLLING_TREND_SQL = f"""
WITH {_P},
d AS ({DAILY_BY_MODE_SQL.replace(f"WITH {_P}", "")})
SELECT dia_transporte, tipo_transporte, cantidad,
       avg(cantidad) OVER (PARTITION BY tipo_transporte ORDER BY dia_transporte
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tendencia
FROM d
"""

TOP_OPERATORS_SQL = f"""
WITH {_P}, {_OPS}
SELECT nombre_empresa, cantidad,
       CAST(row_number() OVER (ORDER BY cantidad DESC, nombre_empresa) AS INTEGER) AS posicion
FROM ops ORDER BY cantidad DESC, nombre_empresa LIMIT 10
"""

OPERATOR_MARKET_SHARE_SQL = f"""
WITH {_P}, {_OPS}, t AS (SELECT sum(cantidad) AS total FROM prepared)
SELECT nombre_empresa, cantidad,
       CASE WHEN t.total > 0 THEN cantidad / t.total * 100 ELSE 0.0 END AS cuota,
       CAST(row_number() OVER (ORDER BY cantidad DESC, nombre_empresa) AS INTEGER) AS posicion
FROM ops, t
"""

TOP_LINES_PER_MODE_SQL = f"""
WITH {_P},
l AS (SELECT tipo_transporte, linea, CAST(sum(cantidad) AS BIGINT) AS cantidad
      FROM prepared WHERE tipo_transporte IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tipo_transporte ORDER BY cantidad DESC, linea) AS INTEGER)
             AS posicion FROM l)
SELECT tipo_transporte, linea, cantidad, posicion FROM r WHERE posicion <= 10
"""

RAIN_IMPACT_BY_MODE_SQL = f"""
WITH {_P},
d AS (SELECT tipo_transporte, dia_transporte, sum(cantidad) AS pasajeros,
             CASE WHEN min(precipitacion_total) = max(precipitacion_total) THEN max(precipitacion_total)
                  ELSE avg(precipitacion_total) END AS lluvia
      FROM prepared WHERE tipo_transporte IS NOT NULL GROUP BY ALL),
m AS (SELECT tipo_transporte, avg(pasajeros) FILTER (WHERE lluvia > 0) AS d_lluvia,
             avg(pasajeros) FILTER (WHERE lluvia = 0) AS d_seco FROM d GROUP BY ALL)
SELECT tipo_transporte, d_lluvia, d_seco, {_pct('d_lluvia', 'd_seco')} AS imp_lluvia FROM m
"""

PROVINCE_MODE_MONTHLY_SQL = f"""
WITH {_P}
SELECT date_trunc('month', dia_transporte)::DATE AS mes, provincia, tipo_transporte,
       CAST(sum(cantidad) AS BIGINT) AS pasajeros, count(DISTINCT dia_transporte) AS dias, count(*) AS registros
FROM prepared WHERE tipo_transporte IS NOT NULL GROUP BY ALL
"""

DATE_BOUNDS_SQL = f"WITH {_P} SELECT min(dia_transporte) AS min_date, max(dia_transporte) AS max_date FROM prepared"

PROVINCE_VALUES_SQL = f"""
WITH {_P}, v AS (SELECT DISTINCT provincia FROM prepared WHERE provincia IS NOT NULL)
SELECT provincia, CAST(row_number() OVER (ORDER BY provincia) AS INTEGER) AS orden FROM v
"""

JURISDICTION_VALUES_SQL = f"""
WITH {_P}, v AS (SELECT DISTINCT jurisdiccion FROM prepared WHERE provincia = 'Buenos Aires')
SELECT jurisdiccion, CAST(row_number() OVER (ORDER BY jurisdiccion) AS INTEGER) AS orden FROM v
"""

KPI_BY_PROVINCE_SQL = f"""
WITH {_P},
days AS (SELECT provincia, dia_transporte, any_value(es_finde) AS es_finde, sum(cantidad) AS pasajeros,
                CASE WHEN min(precipitacion_total) = max(precipitacion_total) THEN max(precipitacion_total)
                     ELSE avg(precipitacion_total) END AS lluvia,
                CASE WHEN min(temp_max) = max(temp_max) THEN max(temp_max) ELSE avg(temp_max) END AS temp_max
         FROM prepared GROUP BY provincia, dia_transporte),
thr AS (SELECT provincia, CASE WHEN max(temp_max) > 30 THEN 30.0 ELSE quantile_cont(temp_max, 0.8) END AS umbral_calor
        FROM days GROUP BY provincia),
m AS (SELECT d.provincia, any_value(t.umbral_calor) AS umbral_calor,
             avg(pasajeros) FILTER (WHERE lluvia > 0) AS d_lluvia, avg(pasajeros) FILTER (WHERE lluvia = 0) AS d_seco,
             avg(pasajeros) FILTER (WHERE d.temp_max >= t.umbral_calor) AS d_calor,
             avg(pasajeros) FILTER (WHERE d.temp_max < t.umbral_calor) AS d_fresco,
             avg(pasajeros) FILTER (WHERE es_finde) AS p_fin, avg(pasajeros) FILTER (WHERE NOT es_finde) AS p_lab
      FROM days d JOIN thr t USING (provincia) GROUP BY d.provincia),
ops AS (SELECT provincia, nombre_empresa, sum(cantidad) AS cantidad FROM prepared GROUP BY ALL),
lead AS (SELECT provincia, arg_min(nombre_empresa, (-cantidad, nombre_empresa)) AS top_empresa,
                CAST(max(cantidad) AS BIGINT) AS pasajeros_top, sum(cantidad) AS total FROM ops GROUP BY provincia),
k AS (SELECT m.*, {_pct('d_lluvia', 'd_seco')} AS imp_lluvia, {_pct('d_calor', 'd_fresco')} AS imp_calor,
             {_pct('p_fin', 'p_lab')} AS imp_finde, lead.top_empresa, lead.pasajeros_top,
             CASE WHEN lead.total > 0 THEN lead.pasajeros_top / lead.total * 100 ELSE 0.0 END AS cuota
      FROM m JOIN lead USING (provincia))
SELECT provincia, coalesce(d_lluvia, 0.0) AS d_lluvia, imp_lluvia,
       CASE WHEN imp_lluvia < 0 THEN 'neg' ELSE 'pos' END AS tag_lluvia, umbral_calor,
       coalesce(d_calor, 0.0) AS d_calor, imp_calor, CASE WHEN imp_calor < 0 THEN 'neg' ELSE 'pos' END AS tag_calor,
       coalesce(p_fin, 0.0) AS p_fin, imp_finde, CASE WHEN imp_finde < 0 THEN 'neg' ELSE 'pos' END AS tag_finde,
       top_empresa, pasajeros_top, cuota
FROM k
"""

KPI_SUMMARY_SQL = (
    KPI_BY_PROVINCE_SQL.replace(f"WITH {_P},", f"WITH p0 AS ({PREPARED_FACT_SQL}), "
                                "prepared AS (SELECT * REPLACE ('all' AS provincia) FROM p0),", 1)
    .replace("SELECT provincia, coalesce(d_lluvia", "SELECT coalesce(d_lluvia")
)


def impact_changes(s: DataFrame) -> DataFrame:
    """The three impacts in long form: group mean, base mean and their percentage change."""
    stats = impact_stats(day_totals(s), [])
    rows = F.array(
        F.struct(F.lit("lluvia").alias("impacto"), F.col("d_lluvia").alias("grupo"),
                 F.col("d_seco").alias("base"), F.col("imp_lluvia").alias("cambio")),
        F.struct(F.lit("calor").alias("impacto"), F.col("d_calor").alias("grupo"),
                 F.col("d_fresco").alias("base"), F.col("imp_calor").alias("cambio")),
        F.struct(F.lit("finde").alias("impacto"), F.col("p_fin").alias("grupo"),
                 F.col("p_lab").alias("base"), F.col("imp_finde").alias("cambio")),
    )
    return stats.select(F.inline(rows))


def filter_values(prepared: DataFrame, provincia: str = "Buenos Aires") -> DataFrame:
    """Both slicing lists in one table: provinces, and the jurisdictions within ``provincia``."""
    prov = province_values(prepared).select(
        F.lit("provincia").alias("columna"), F.col("provincia").alias("valor"), "orden"
    )
    jur = jurisdiction_values(prepared, provincia).select(
        F.lit("jurisdiccion").alias("columna"), F.col("jurisdiccion").alias("valor"), "orden"
    )
    return prov.unionByName(jur)
