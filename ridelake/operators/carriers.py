"""Operators recognised across spellings of their names, and gaps in the service of their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.cleaning import CLEAN_TRIPS_SQL, DEDUPE_RIDERSHIP_LATEST_SQL
from ridelake.operators.preparation import PREPARED_FACT_SQL
from ridelake.operators.reports import operator_totals
from ridelake.sources.tables import stored


def operator_key(name: Column | str) -> Column:
    """What spellings of one operator share: its letters and digits, without case, accents and repeated ñ."""
    c = F.col(name) if isinstance(name, str) else name
    plain = F.translate(F.regexp_replace(F.lower(c), "ñ+", "ñ"), "áéíóúüñ", "aeiouun")
    return F.regexp_replace(plain, r"[^\p{L}\p{Nd}]", "")


def _operators(s: DataFrame) -> DataFrame:
    names = operator_totals(s).withColumn("_key", operator_key("nombre_empresa"))
    return names.groupBy("_key").agg(
        F.min_by("nombre_empresa", F.struct(-F.col("cantidad"), "nombre_empresa")).alias("operador"),
        F.array_sort(F.collect_list("nombre_empresa")).alias("nombres"),
        F.sum("cantidad").alias("cantidad"),
    )


def operator_master(s: DataFrame) -> DataFrame:
    """One row per operator of a prepared slice: its busiest name, all its names in order, and its passengers."""
    return _operators(s).drop("_key")


def service_gaps(s: DataFrame) -> DataFrame:
    """Runs of days without passengers on lines that carried some before and after.

    Days with a total of 0 or less count like days without rows.  A line's
    window holds one row per active day, so the calendar bounds it.
    """
    line = ["_key", "linea"]
    days = s.groupBy(operator_key("nombre_empresa").alias("_key"), "linea", "dia_transporte").agg(F.sum("cantidad").alias("_total"))
    before = F.lag("dia_transporte").over(Window.partitionBy(*line).orderBy("dia_transporte"))
    active = days.where((F.col("_total") > 0) & F.col("dia_transporte").isNotNull()).withColumn("_before", before)
    gaps = active.withColumn("dias", F.datediff("dia_transporte", "_before") - 1).where("dias > 0")
    return gaps.join(_operators(s).select("_key", "operador"), "_key").select(
        "operador",
        "linea",
        F.date_add("_before", 1).alias("desde"),
        F.date_sub("dia_transporte", 1).alias("hasta"),
        "dias",
    )


# A name is cut into four parts.  Two edits spoil two parts at most, so two stay
# whole and shift by as much as the edits before them insert or delete: (first
# part, second part, their shifts, difference in length).
_WHOLE_PARTS = [
    (i, j, a, b, longer)
    for i in range(4)
    for j in range(i + 1, 4)
    for longer in range(3)
    for a in range(-2, 3)
    for b in range(-2, 3)
    if abs(a) + abs(b - a) + abs(longer - b) <= 2
]


def _part_of(key: str, length: Column, part: Column, shift: Column) -> Column:
    """The ``part``-th quarter of a name of ``length`` letters, looked up in ``key`` with a shift."""
    start, end = F.floor(length * part / 4), F.floor(length * (part + 1) / 4)
    return F.when((start + shift >= 0) & (end + shift <= F.length(key)), F.substring(key, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _blocks(operators: DataFrame, combinations: list[tuple]) -> DataFrame:
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("i", "j", "a", "b", "longer"), c)]) for c in combinations])
    each = operators.withColumn("_c", F.explode(table)).withColumn("_length", F.length("_key") - F.col("_c.longer")).where("_length >= 0")
    first, second = (_part_of("_key", F.col("_length"), F.col(f"_c.{p}"), F.col(f"_c.{s}")) for p, s in (("i", "a"), ("j", "b")))
    each = each.withColumns({"_first": first, "_second": second}).where("_first is not null and _second is not null")
    return each.select("_key", F.xxhash64("_length", "_c.i", "_c.j", "_first", "_second").alias("_block")).distinct()


def misspelt_operators(s: DataFrame) -> DataFrame:
    """Pairs of operators whose names are at most two edits apart, the busier one as the suggestion.

    Only names that share two of four parts are compared, which finds every
    such pair without comparing all names with each other.
    """
    operators = _operators(s).select("_key", "operador", "cantidad")
    # Blocks come from the shorter name's own parts, and from every place where the longer one may hold them.
    own = _blocks(operators, [(i, j, 0, 0, 0) for i in range(4) for j in range(i + 1, 4)]).withColumnRenamed("_key", "_short")
    pairs = _blocks(operators, _WHOLE_PARTS).join(own, "_block").where("_key <> _short").select(F.least("_key", "_short").alias("_a"), F.greatest("_key", "_short").alias("_b")).distinct()
    near = pairs.withColumn("ediciones", F.levenshtein("_a", "_b", 2)).where("ediciones >= 0")
    side = lambda name: operators.select(F.col("_key").alias(name), F.struct((-F.col("cantidad")).alias("_order"), "operador", "cantidad").alias(f"{name}_of"))
    both = near.join(side("_a"), "_a").join(side("_b"), "_b")
    busier, other = F.least("_a_of", "_b_of"), F.greatest("_a_of", "_b_of")
    return both.select(
        other["operador"].alias("operador"),
        busier["operador"].alias("sugerencia"),
        "ediciones",
        other["cantidad"].alias("cantidad"),
        busier["cantidad"].alias("cantidad_sugerida"),
    )


def suspicious_counts(s: DataFrame, factor: float = 5.0, least_days: int = 8) -> DataFrame:
    """Daily counts of a line far from its usual count on that weekday, with the files that they came from.

    ``s`` holds prepared rows with their ``source_file``.  Usual is the median
    over the line's days of that weekday, and far is more than ``factor`` times
    the median distance from it; a few wrong counts move neither.  Lines with
    fewer than ``least_days`` such days are left out.  A window holds one row
    per day of a line, so the calendar bounds it.

    The rows are stored once for the operators' names and the lines' days.
    All rows of a line then move to one task, which sums its days and compares them.
    """
    s = stored(s.select("nombre_empresa", "linea", "dia_transporte", "source_file", "cantidad"), "line-counts")
    lines = s.withColumn("_key", operator_key("nombre_empresa")).repartition("_key", "linea")
    days = lines.groupBy("_key", "linea", "dia_transporte").agg(
        F.sum("cantidad").alias("cantidad"), F.array_sort(F.collect_set("source_file")).alias("archivos")
    )
    alike = Window.partitionBy("_key", "linea", F.weekday("dia_transporte"))
    days = days.withColumns({"mediana": F.percentile("cantidad", F.lit(0.5)).over(alike), "_days": F.count(F.lit(1)).over(alike)})
    days = days.withColumn("_distance", F.abs(F.col("cantidad") - F.col("mediana")))
    days = days.withColumn("desvio", F.percentile("_distance", F.lit(0.5)).over(alike))
    far = days.where((F.col("_days") >= least_days) & (F.col("_distance") > factor * F.col("desvio")))
    return far.join(_operators(s).select("_key", "operador"), "_key").select("operador", "linea", "dia_transporte", "cantidad", "mediana", "desvio", "archivos")


# --- reference SQL (DuckDB) ---------------------------------------------------

_KEYED = f"""
keyed AS (SELECT *, regexp_replace(translate(regexp_replace(lower(nombre_empresa), 'ñ+', 'ñ', 'g'), 'áéíóúüñ', 'aeiouun'),
                                   '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS k FROM ({PREPARED_FACT_SQL})),
names AS (SELECT k, nombre_empresa, CAST(sum(cantidad) AS BIGINT) AS n FROM keyed GROUP BY ALL),
operators AS (SELECT k, first(nombre_empresa ORDER BY n DESC, nombre_empresa) AS operador,
                     list(nombre_empresa ORDER BY nombre_empresa) AS nombres, CAST(sum(n) AS BIGINT) AS cantidad
              FROM names GROUP BY k)
"""

MISSPELT_OPERATORS_SQL = f"""
WITH {_KEYED}
SELECT b.operador, a.operador AS sugerencia, CAST(levenshtein(a.k, b.k) AS INTEGER) AS ediciones, b.cantidad, a.cantidad AS cantidad_sugerida
FROM operators a JOIN operators b ON a.k <> b.k AND levenshtein(a.k, b.k) <= 2
 AND (a.cantidad > b.cantidad OR (a.cantidad = b.cantidad AND a.operador < b.operador))
"""

# The latest deliveries take the place of the stored fact table.
SUSPICIOUS_COUNTS_SQL = f"""
WITH delivered AS ({DEDUPE_RIDERSHIP_LATEST_SQL}),
ridership_fact AS (SELECT *, NULL::DOUBLE AS temp_promedio, NULL::DOUBLE AS temp_max, NULL::DOUBLE AS temp_min,
                          NULL::DOUBLE AS precipitacion_total FROM ({CLEAN_TRIPS_SQL.replace("FROM ridership_raw", "FROM delivered")})),
{_KEYED.replace("SELECT dia_transporte,", "SELECT source_file, dia_transporte,")},
days AS (SELECT k, linea, dia_transporte, isodow(dia_transporte) AS w, CAST(sum(cantidad) AS BIGINT) AS cantidad,
                list_sort(list(DISTINCT source_file)) AS archivos FROM keyed GROUP BY ALL),
usual AS (SELECT *, median(cantidad) OVER g AS mediana, count(*) OVER g AS n FROM days WINDOW g AS (PARTITION BY k, linea, w)),
spread AS (SELECT *, median(abs(cantidad - mediana)) OVER (PARTITION BY k, linea, w) AS desvio FROM usual)
SELECT operador, linea, dia_transporte, spread.cantidad, mediana, desvio, archivos
FROM spread JOIN operators USING (k) WHERE n >= 8 AND abs(spread.cantidad - mediana) > 5 * desvio
"""

OPERATOR_MASTER_SQL = f"WITH {_KEYED} SELECT operador, nombres, cantidad FROM operators"

SERVICE_GAPS_SQL = f"""
WITH {_KEYED},
active AS (SELECT k, linea, dia_transporte AS d FROM keyed GROUP BY ALL HAVING sum(cantidad) > 0),
idle AS (SELECT k, linea, lag(d) OVER (PARTITION BY k, linea ORDER BY d) AS a, d AS b FROM active)
SELECT operador, linea, a + 1 AS desde, b - 1 AS hasta, CAST(b - a - 1 AS INTEGER) AS dias
FROM idle JOIN operators USING (k) WHERE b - a > 1
"""
