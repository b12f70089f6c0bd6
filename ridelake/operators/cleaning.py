"""Cleaning of delivered ridership rows and selection of their latest versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import sql_text as _sql
from ridelake.functions import (
    capitalize_first,
    coerce_count,
    null_if_token,
    parse_dayfirst_date,
    strip_blanks,
    title_case,
)
from ridelake.schemas import RECORD_KEY, RIDERSHIP_COLUMNS

_RAW_LOWER = {c.lower() for c in RIDERSHIP_COLUMNS}


# Fill values for missing place and authority labels.
LABEL_DEFAULTS = {"provincia": "Desconocida", "municipio": "Desconocido", "jurisdiccion": "Desconocida"}

# Delivered columns that the fact table does not keep.
OPTIONAL_COLUMNS = ("dato_preliminar",)


def _label_normalizers() -> dict:
    return {
        "provincia": lambda c: title_case(strip_blanks(c)),
        "municipio": lambda c: title_case(strip_blanks(c)),
        "jurisdiccion": lambda c: capitalize_first(strip_blanks(c)),
    }


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Column names in lower case (not trimmed)."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_optional_columns(df: DataFrame, names=OPTIONAL_COLUMNS) -> DataFrame:
    """Drop the provisional-data flag (and other optional columns) when present; rows stay."""
    return df.drop(*[n for n in names if n in df.columns])


def nulls_from_tokens(df: DataFrame) -> DataFrame:
    """Delivered text columns with missing-value tokens turned into null."""
    return df.withColumns({c: null_if_token(F.col(c)) for c in df.columns if c in _RAW_LOWER})


def fill_missing_labels(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Missing provinces and jurisdictions become 'Desconocida', municipalities 'Desconocido'."""
    defaults = LABEL_DEFAULTS if defaults is None else defaults
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns})


def normalize_labels(df: DataFrame) -> DataFrame:
    """Strip the three labels; title-case provinces and municipalities, capitalise jurisdictions."""
    rules = {k: v for k, v in _label_normalizers().items() if k in df.columns}
    return df.withColumns({c: fn(F.col(c)) for c, fn in rules.items()})


def parse_days(df: DataFrame, date_format: str = "d/M/yyyy") -> DataFrame:
    """``dia_transporte`` parsed day-first into a date (null when it is not a valid day)."""
    if "dia_transporte" not in df.columns:
        raise ValueError("ridership rows need a dia_transporte column")
    return df.withColumn("dia_transporte", parse_dayfirst_date("dia_transporte", date_format))


def coerce_count_column(df: DataFrame) -> DataFrame:
    """``cantidad`` as a whole number: missing is 0, fractions truncate, text fails the job."""
    return df.withColumn("cantidad", coerce_count("cantidad")) if "cantidad" in df.columns else df


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Rows whose day is missing or did not parse are removed."""
    return df.where(F.col("dia_transporte").isNotNull())


def filter_province_ci(df: DataFrame, provincia: str | None) -> DataFrame:
    """Rows of one cleaned province, ignoring case; None or '' keeps every row."""
    if not provincia or "provincia" not in df.columns:
        return df
    return df.where(F.upper("provincia") == F.upper(F.lit(provincia)))


def clean_trips(
    raw: DataFrame,
    provincia_filter: str | None = None,
    date_format: str = "d/M/yyyy",
) -> DataFrame:
    """Clean parsed ridership rows; a narrow projection and filter, no shuffle.

    Column names are lower-cased and ``dato_preliminar`` is dropped; other
    columns (such as ``source_file``) pass through.  Missing-value tokens
    become null; missing provinces and jurisdictions become ``Desconocida``
    and municipalities ``Desconocido``; those three labels are stripped, and
    provinces and municipalities title-cased, jurisdictions capitalised.
    ``provincia_filter`` keeps one cleaned province, ignoring case, before
    any alias repair.  Days are parsed day-first and rows without a valid day
    are dropped; counts become whole numbers.
    """
    return (
        raw.transform(lowercase_columns)
        .transform(drop_optional_columns)
        .transform(nulls_from_tokens)
        .transform(fill_missing_labels)
        .transform(normalize_labels)
        .transform(filter_province_ci, provincia_filter)
        .transform(parse_days, date_format)
        .transform(coerce_count_column)
        .transform(drop_invalid_dates)
    )


def exclude_boats(df: DataFrame, column: str = "tipo_transporte") -> DataFrame:
    """Drop rows whose mode mentions boats ('lancha', any case); null modes stay."""
    return df.where(~F.coalesce(F.col(column).rlike("(?iu)lancha"), F.lit(False)))


def null_safe_equal(left: DataFrame, right: DataFrame, columns) -> Column:
    """Conjunction of null-safe equalities of ``columns`` between two frames."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def dedupe_latest(raw: DataFrame, key=RECORD_KEY, version: str = "ingested_at") -> DataFrame:
    """Latest delivered version of each record.

    A record is identified by its raw day and label columns (null equal to
    null).  Rows with the record's greatest ``version`` are kept; exact
    repeats collapse to one while different rows tied on the version all
    stay.  Rows move once, together with those of other days that have the same
    labels: repeated names compress well on the way, and the repeats of a row
    arrive with it, so collapsing them needs no further shuffle.  The newest
    version comes first in its record, so a record with very many versions or
    copies passes through row by row and is never held in memory.
    """
    newest = F.first(version).over(Window.partitionBy(*key).orderBy(F.desc_nulls_last(version)))
    labels = [c for c in key if c != "DIA_TRANSPORTE"] or key
    latest = raw.repartition(*labels).withColumn("_latest", newest).where(F.col(version).eqNullSafe(F.col("_latest")))
    return latest.drop("_latest").distinct()


# --- reference SQL (DuckDB) ---------------------------------------------------

_CLEAN_SELECT = f"""
SELECT source_file, ingested_at, {_sql.dayfirst_date(_sql.null_token('DIA_TRANSPORTE'))} AS dia_transporte,
       {_sql.null_token('NOMBRE_EMPRESA')} AS nombre_empresa, {_sql.null_token('LINEA')} AS linea,
       {_sql.null_token('TIPO_TRANSPORTE')} AS tipo_transporte,
       {_sql.capitalize(_sql.strip("coalesce(" + _sql.null_token('JURISDICCION') + ", 'Desconocida')"))} AS jurisdiccion,
       {_sql.title(_sql.strip("coalesce(" + _sql.null_token('PROVINCIA') + ", 'Desconocida')"))} AS provincia,
       {_sql.title(_sql.strip("coalesce(" + _sql.null_token('MUNICIPIO') + ", 'Desconocido')"))} AS municipio,
       {_sql.count('CANTIDAD')} AS cantidad
FROM ridership_raw
"""

CLEAN_TRIPS_SQL = f"SELECT * FROM ({_CLEAN_SELECT}) WHERE dia_transporte IS NOT NULL"

FILTER_PROVINCE_CI_SQL = f"{CLEAN_TRIPS_SQL} AND upper(provincia) = upper('buenos aires')"

DEDUPE_RIDERSHIP_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM ridership_raw),
m AS (SELECT *, max(ingested_at) OVER (PARTITION BY DIA_TRANSPORTE, NOMBRE_EMPRESA, LINEA, TIPO_TRANSPORTE,
                                       JURISDICCION, PROVINCIA, MUNICIPIO) AS latest FROM d)
SELECT * EXCLUDE (latest) FROM m WHERE ingested_at IS NOT DISTINCT FROM latest
"""
