"""Preparation of the stored fact table for reporting, and slicing.

Preparation is a narrow projection and filter over the fact table: it adds
calendar attributes, drops boats and repairs the place, jurisdiction, mode,
line, municipality and operator names.  Every report takes a slice of the
prepared table, cut by an inclusive day range and by geography.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import (
    calendar_columns,
    canonical_jurisdiction,
    canonical_province,
    capitalize_first,
    repair_operator_name,
    strip_line_prefix,
    title_case,
)
from ridelake.functions import sql_text as _sql
from ridelake.operators.cleaning import exclude_boats
from ridelake.schemas import FACT_COLUMNS, PREPARED_COLUMNS

ALL = "Todas"

# Repair applied to each label column of the fact table by preparation.
REPAIRS = {
    "provincia": canonical_province,
    "municipio": title_case,
    "jurisdiccion": canonical_jurisdiction,
    "tipo_transporte": capitalize_first,
    "linea": strip_line_prefix,
    "nombre_empresa": repair_operator_name,
}


def repair_labels(rows: DataFrame) -> DataFrame:
    """``rows`` without boats, their label columns repaired."""
    return exclude_boats(rows).withColumns({name: fn(F.col(name)) for name, fn in REPAIRS.items()})


def prepare_fact(fact: DataFrame) -> DataFrame:
    """Prepared fact rows: calendar attributes added, boats dropped, names repaired.

    A narrow projection: repairs of columns that a query never reads are dropped by the optimizer.
    """
    df = repair_labels(fact).withColumns(calendar_columns("dia_transporte"))
    return df.select(*PREPARED_COLUMNS)


def summed_rows(rows: DataFrame, keys) -> DataFrame:
    """``rows`` summed per combination of ``keys``: their passengers, and how many rows there were as ``registros``.

    Rows that are sums already add up their ``registros``.  Reports that only
    add up passengers take such sums in place of the rows.
    """
    count = F.sum("registros") if "registros" in rows.columns else F.count(F.lit(1))
    return rows.groupBy(*keys).agg(count.alias("registros"), F.sum("cantidad").alias("cantidad"))


def prepared_sums(fact: DataFrame, columns) -> DataFrame:
    """Passengers per combination of prepared ``columns``, with names repaired after summing.

    Fact rows are summed by their raw labels first, so only the distinct
    labels are repaired.  Rows whose labels become equal aren't summed again.
    """
    keys = [c for c in FACT_COLUMNS if c in columns]
    sums = summed_rows(exclude_boats(fact), keys)
    sums = sums.withColumns({name: fn(F.col(name)) for name, fn in REPAIRS.items() if name in keys})
    return sums.withColumns(calendar_columns("dia_transporte")) if "dia_transporte" in keys else sums


def filter_date_range(
    df: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Rows with ``start_date <= dia_transporte <= end_date``; no filter unless both are given."""
    if start_date is None or end_date is None:
        return df
    lo = F.lit(start_date).cast("date")
    hi = F.lit(end_date).cast("date")
    return df.where(F.col("dia_transporte").between(lo, hi))


def filter_geography(
    df: DataFrame,
    provincia: str | None = ALL,
    jurisdiccion: str | None = ALL,
) -> DataFrame:
    """One repaired province and, for Buenos Aires only, one jurisdiction.

    ``Todas`` (or None) means no filter on that column; matches are exact.
    """
    if provincia in (None, ALL):
        return df
    df = df.where(F.col("provincia") == F.lit(provincia))
    if provincia == "Buenos Aires" and jurisdiccion not in (None, ALL):
        df = df.where(F.col("jurisdiccion") == F.lit(jurisdiccion))
    return df


def slice_prepared(
    prepared: DataFrame,
    start_date=None,
    end_date=None,
    provincia: str | None = ALL,
    jurisdiccion: str | None = ALL,
) -> DataFrame:
    """The report slice: day range first, then geography."""
    return filter_geography(
        filter_date_range(prepared, start_date, end_date), provincia, jurisdiccion
    )


# --- reference SQL (DuckDB) ---------------------------------------------------



PREPARED_FACT_SQL = f"""
SELECT dia_transporte,
       {_sql.province('provincia')} AS provincia,
       {_sql.title('municipio')} AS municipio,
       {_sql.jurisdiction('jurisdiccion')} AS jurisdiccion,
       cantidad,
       {_sql.capitalize('tipo_transporte')} AS tipo_transporte,
       {_sql.line('linea')} AS linea,
       {_sql.operator('nombre_empresa')} AS nombre_empresa,
       temp_promedio, temp_max, temp_min, precipitacion_total,
       dayname(dia_transporte) AS dia_semana,
       {_sql.WEEKDAY_LABELS}[isodow(dia_transporte)] AS dia_semana_es,
       isodow(dia_transporte) >= 6 AS es_finde
FROM ridership_fact
WHERE NOT coalesce(regexp_matches(tipo_transporte, 'lancha', 'i'), false)
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM ({PREPARED_FACT_SQL})
WHERE dia_transporte BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
"""

FILTER_GEOGRAPHY_SQL = f"""
SELECT * FROM ({PREPARED_FACT_SQL})
WHERE provincia = 'Buenos Aires' AND jurisdiccion = 'Nacional'
"""
