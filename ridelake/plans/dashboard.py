"""One dashboard refresh for a slice, as a single table of report sections.

Each section is an ordinary report over the same slice; their rows are
serialised to JSON and stacked into (seccion, clave, valor) rows, so a
front end can read every dataset of one refresh from one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators import reports as R
from ridelake.functions import calendar_columns
from ridelake.operators.preparation import ALL, filter_date_range, filter_geography, summed_rows
from ridelake.plans.daily_summary import SUMMARY_KEYS
from ridelake.sources.tables import stored

# Prepared columns that the reports of a refresh read.
_READ = (
    "dia_transporte", "provincia", "jurisdiccion", "tipo_transporte", "nombre_empresa", "cantidad",
    "temp_promedio", "temp_max", "temp_min", "precipitacion_total", "dia_semana", "dia_semana_es", "es_finde",
)


def _places(prepared: DataFrame) -> DataFrame:
    """The few (day, province, jurisdiction) combinations, which bounds and filter lists come from."""
    return stored(prepared.select("dia_transporte", "provincia", "jurisdiccion").distinct(), "dashboard-places")


def _section(name: str, df: DataFrame, key: Column) -> DataFrame:
    return df.select(
        F.lit(name).alias("seccion"),
        key.cast("string").alias("clave"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("valor"),
    )


def slice_report(
    prepared: DataFrame,
    start_date=None,
    end_date=None,
    provincia: str | None = ALL,
    jurisdiccion: str | None = ALL,
    top_k: int = R.TOP_K,
) -> DataFrame:
    """Bounds, filter lists, indicators, trend, weather means, weekday matrix and top operators.

    Reads the prepared table twice: once for the places and once for the slice.
    """
    places = _places(prepared)
    dated = filter_date_range(places, start_date, end_date)
    s = filter_geography(filter_date_range(prepared, start_date, end_date), provincia, jurisdiccion)
    s = stored(s.select(*_READ), "dashboard-slice")
    sections = [
        _section("limites", R.date_bounds(places), F.lit("todo")),
        _section("provincias", R.province_values(dated), F.col("orden")),
        _section("indicadores", R.kpi_summary(s), F.lit("slice")),
        _section("tendencia", R.rolling_trend(s), F.concat_ws("|", "tipo_transporte", "dia_transporte")),
        _section("clima", R.mode_weather_mean(s), F.concat_ws("|", "tipo_transporte", "clima")),
        _section("semana", R.weekday_pivot(s), F.col("tipo_transporte")),
        _section("empresas", R.top_operators(s, top_k), F.col("posicion")),
    ]
    if provincia == "Buenos Aires":
        in_province = dated.where(F.col("provincia") == provincia)
        sections.insert(2, _section("jurisdicciones", R.dimension_values(in_province, "jurisdiccion"), F.col("orden")))
    return reduce(DataFrame.unionByName, sections)


def _figures(section: str, df: DataFrame, key: Column, series: Column | None = None, value: Column | None = None, text: Column | None = None, keep: list[str] = ()) -> DataFrame:
    return df.select(
        *keep,
        F.lit(section).alias("seccion"),
        key.cast("string").alias("clave"),
        (F.lit("") if series is None else series).alias("serie"),
        (F.lit(None) if value is None else value).cast("double").alias("valor"),
        (F.lit(None) if text is None else text).cast("string").alias("texto"),
    )


def _unfolded(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every other column of ``df`` as rows (name, number, word)."""
    types = dict(df.dtypes)
    cells = [
        F.struct(
            F.lit(c).alias("name"),
            F.lit(None).cast("double").alias("number") if types[c] == "string" else F.col(c).cast("double").alias("number"),
            F.col(c).alias("word") if types[c] == "string" else F.lit(None).cast("string").alias("word"),
        )
        for c in df.columns
        if c not in keep
    ]
    return df.select(*keep, F.inline(F.array(*cells)))


def with_choices(rows: DataFrame) -> DataFrame:
    """``rows`` once for each choice of the dashboard that holds them, as ``sel_provincia`` and ``sel_jurisdiccion``.

    A row belongs to the choice of everything, to its province and, in Buenos
    Aires, to its jurisdiction; names equal to the word for everything are no choice.
    """
    province, jurisdiction = F.col("provincia"), F.col("jurisdiccion")
    choice = lambda p, j: F.struct(p.alias("sel_provincia"), j.alias("sel_jurisdiccion"))
    named = lambda c: c.isNotNull() & (c != ALL)
    choices = F.array(
        choice(F.lit(ALL), F.lit(ALL)),
        F.when(named(province), choice(province, F.lit(ALL))),
        F.when((province == "Buenos Aires") & named(jurisdiction), choice(province, jurisdiction)),
    )
    return rows.withColumn("_choice", F.explode(F.array_compact(choices))).select(*rows.columns, "_choice.*")


def figures_of_every_choice(prepared: DataFrame) -> DataFrame:
    """The figures of :func:`slice_figures` for every province and jurisdiction that the dashboard offers.

    The rows are summed per day, place, mode and operator once, and these sums
    serve every choice, so a choice costs no scan of its own.
    """
    by = ["sel_provincia", "sel_jurisdiccion"]
    sums = stored(summed_rows(prepared, SUMMARY_KEYS), "dashboard-sums").withColumns(calendar_columns("dia_transporte"))
    s = with_choices(sums)
    mode, name = F.col("tipo_transporte"), F.col("name")
    sections = [
        _figures("kpi", _unfolded(R.kpis(s, by), (*by,)), name, value=F.col("number"), text=F.col("word"), keep=by),
        _figures("tendencia", R.rolling_trend(s, by=by), F.col("dia_transporte"), mode, F.col("tendencia"), keep=by),
        _figures("clima", R.mode_weather_mean(s, by), F.col("clima"), mode, F.col("cantidad"), keep=by),
        _figures("semana", _unfolded(R.weekday_pivot(s, by), (*by, "tipo_transporte")), name, mode, F.col("number"), keep=by),
        _figures("operador", R.top_operators(s, by=by), F.col("nombre_empresa"), value=F.col("cantidad"), keep=by),
    ]
    return reduce(DataFrame.unionByName, sections).withColumnsRenamed({"sel_provincia": "provincia", "sel_jurisdiccion": "jurisdiccion"})


def slice_figures(prepared: DataFrame, start_date, end_date, provincia: str) -> DataFrame:
    """The refresh for a day range and a province, one figure per row: seccion, clave, serie, valor, texto.

    Bounds cover the whole table and the province list the day range; all
    other figures come from the slice alone.
    """
    places = _places(prepared)
    s = stored(filter_geography(filter_date_range(prepared, start_date, end_date), provincia).select(*_READ), "dashboard-slice")
    bounds = R.date_bounds(places).select(F.col("min_date").cast("string").alias("min_date"), F.col("max_date").cast("string").alias("max_date"))
    mode, name = F.col("tipo_transporte"), F.col("name")
    in_dates = filter_date_range(places, start_date, end_date)
    sections = [
        _figures("limites", _unfolded(bounds), name, text=F.col("word")),
        _figures("provincia", in_dates.select("provincia").distinct().where("provincia is not null"), F.col("provincia")),
        _figures("kpi", _unfolded(R.kpi_summary(s)), name, value=F.col("number"), text=F.col("word")),
        _figures("tendencia", R.rolling_trend(s), F.col("dia_transporte"), mode, F.col("tendencia")),
        _figures("clima", R.mode_weather_mean(s), F.col("clima"), mode, F.col("cantidad")),
        _figures("semana", _unfolded(R.weekday_pivot(s), ("tipo_transporte",)), name, mode, F.col("number")),
        _figures("operador", R.top_operators(s), F.col("nombre_empresa"), value=F.col("cantidad")),
    ]
    if provincia == "Buenos Aires":
        offered = filter_geography(in_dates, provincia).select("jurisdiccion").distinct().where("jurisdiccion is not null")
        sections.append(_figures("jurisdiccion", offered, F.col("jurisdiccion")))
    return reduce(DataFrame.unionByName, sections)
