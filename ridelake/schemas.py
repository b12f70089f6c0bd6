"""Column lists and schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a delivered ridership file, in delivery order.
RIDERSHIP_COLUMNS = (
    "DIA_TRANSPORTE",
    "NOMBRE_EMPRESA",
    "LINEA",
    "TIPO_TRANSPORTE",
    "JURISDICCION",
    "PROVINCIA",
    "MUNICIPIO",
    "CANTIDAD",
    "DATO_PRELIMINAR",
)

# Columns that identify one ridership record across re-deliveries.
RECORD_KEY = (
    "DIA_TRANSPORTE",
    "NOMBRE_EMPRESA",
    "LINEA",
    "TIPO_TRANSPORTE",
    "JURISDICCION",
    "PROVINCIA",
    "MUNICIPIO",
)

WEATHER_COLUMNS = ("temp_promedio", "temp_max", "temp_min", "precipitacion_total")

TRIP_COLUMNS = (
    "dia_transporte",
    "provincia",
    "municipio",
    "jurisdiccion",
    "cantidad",
    "tipo_transporte",
    "linea",
    "nombre_empresa",
)

FACT_COLUMNS = TRIP_COLUMNS + WEATHER_COLUMNS

CALENDAR_COLUMNS = ("dia_semana", "dia_semana_es", "es_finde")

PREPARED_COLUMNS = FACT_COLUMNS + CALENDAR_COLUMNS

FACT_SCHEMA = T.StructType(
    [
        T.StructField("dia_transporte", T.DateType()),
        T.StructField("provincia", T.StringType()),
        T.StructField("municipio", T.StringType()),
        T.StructField("jurisdiccion", T.StringType()),
        T.StructField("cantidad", T.LongType()),
        T.StructField("tipo_transporte", T.StringType()),
        T.StructField("linea", T.StringType()),
        T.StructField("nombre_empresa", T.StringType()),
        T.StructField("temp_promedio", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("precipitacion_total", T.DoubleType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RIDERSHIP_COLUMNS]
)
