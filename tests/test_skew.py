"""Hot keys: one operator with a third of the rows and one record copied thousands of times."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ridelake.operators import reports as R
from ridelake.operators.carriers import suspicious_counts
from ridelake.operators.cleaning import dedupe_latest
from ridelake.operators.quality import reconcile_days
from tests.test_reports import make_slice

RAW_SCHEMA = ("source_file string, ingested_at timestamp_ntz, DIA_TRANSPORTE string, NOMBRE_EMPRESA string, "
              "LINEA string, TIPO_TRANSPORTE string, JURISDICCION string, PROVINCIA string, MUNICIPIO string, "
              "CANTIDAD string, DATO_PRELIMINAR string")


def skewed_rows(n=6000):
    rows = []
    for i in range(n):
        op = "Hot" if i % 3 == 0 else f"Op{i % 97}"
        day = dt.date(2025, 1, 1) + dt.timedelta(days=i % 60)
        rows.append((day, "Colectivo" if i % 2 else "Tren", op, 1 + i % 13, float(i % 4) / 4, 20.0 + i % 15))
    return rows


def test_hot_operator_results_match_brute_force(spark):
    rows = skewed_rows()
    s = make_slice(spark, rows).repartition(16)
    totals = Counter()
    for r in rows:
        totals[r[2]] += r[3]
    (lead,) = R.leading_operator(s).collect()
    best = min(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    assert (lead.top_empresa, lead.pasajeros_top) == best
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    got = [(r.nombre_empresa, r.cantidad, r.posicion) for r in R.operator_market_share(s).orderBy("posicion").collect()]
    assert got == [(name, total, i + 1) for i, (name, total) in enumerate(ranked)]


def test_aggregates_combine_before_the_shuffle(spark):
    s = make_slice(spark, skewed_rows(600))
    plan = R.operator_totals(s)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_copies_collapse_in_latest_versions(spark):
    base = ("f", dt.datetime(2025, 1, 1), "1/1/2025", "E", "L", "T", "J", "P", "M", "5", "NO")
    newer = ("f_rev1", dt.datetime(2025, 2, 1), "1/1/2025", "E", "L", "T", "J", "P", "M", "6", "NO")
    other = [(f"g{i}", dt.datetime(2025, 1, 1), f"{1 + i % 28}/2/2025", "E", f"L{i}", "T", "J", "P", "M", "1", "NO")
             for i in range(200)]
    rows = [base] * 3000 + [newer] * 2000 + other
    df = spark.createDataFrame(rows, RAW_SCHEMA).repartition(16)
    got = Counter(tuple(r) for r in dedupe_latest(df).collect())
    latest = defaultdict(lambda: None)
    for r in rows:
        key = r[2:9]
        if latest[key] is None or r[1] > latest[key]:
            latest[key] = r[1]
    want = Counter({r: 1 for r in set(rows) if r[1] == latest[r[2:9]]})
    assert got == want


def test_latest_versions_move_rows_once(spark):
    rows = spark.createDataFrame([("f", dt.datetime(2025, 1, 1), "1/1/2025", "E", "L", "T", "J", "P", "M", "5", "NO")], RAW_SCHEMA)
    plan = dedupe_latest(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_latest_versions_move_with_their_labels(spark):
    """Rows of all days with the same labels lie together, so that names compress."""
    rows = spark.createDataFrame([("f", dt.datetime(2025, 1, 1), "1/1/2025", "E", "L", "T", "J", "P", "M", "5", "NO")], RAW_SCHEMA)
    plan = dedupe_latest(rows)._jdf.queryExecution().executedPlan().toString()
    (moved,) = [line for line in plan.splitlines() if "Exchange" in line]
    assert "NOMBRE_EMPRESA" in moved and "DIA_TRANSPORTE" not in moved


def test_days_are_reconciled_without_moving_labels(spark):
    """Rows that differ in a label alone, or in a missing one, stay different rows."""
    day = dt.date(2025, 1, 1)
    kept, unnamed, other = (day, "P", "M", "J", 5, "T", "L", "E"), (day, "P", "M", "J", 5, "T", "L", None), (day, "P", "M", "J", 5, "T", "LE", "")
    schema = "dia_transporte date, provincia string, municipio string, jurisdiccion string, cantidad bigint, tipo_transporte string, linea string, nombre_empresa string"
    found = reconcile_days(spark.createDataFrame([kept, kept, unnamed], schema), spark.createDataFrame([kept, other, other], schema))
    assert [tuple(r) for r in found.collect()] == [(day, 3, 3, 2, 2, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "nombre_empresa" in line]


def test_suspicious_counts_prepare_their_rows_once(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/ridership_fact.parquet").withColumn("source_file", F.lit("f"))
    assert not [f for f in suspicious_counts(rows).inputFiles() if "ridership_fact" in f]
