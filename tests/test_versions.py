"""Tables that keep their history, and what is stored to follow them: summary and published slices."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ridelake.operators.preparation import filter_geography, prepare_fact
from ridelake.plans import dashboard as DB
from ridelake.plans import published as PU
from ridelake.schemas import FACT_SCHEMA
from ridelake.sources.tables import EmptyFrameError, table_scan
from tests.compare import assert_same_rows, rows_of


@pytest.fixture()
def target():
    return os.path.join(tempfile.mkdtemp(prefix="ridelake-versions-"), "fact")


def day(n):
    return dt.date(2025, 1, n)


def facts(spark, *rows):
    """Fact rows from (day, count) or (day, count, mode, operator, province, jurisdiction), without weather."""
    full = [(day(r[0]), *(r[4:6] or ("Salta", "X")), r[1], *(r[2:4] or ("TREN", "Sur"))) for r in rows]
    return spark.createDataFrame([(d, p, "M", j, n, mode, "L", e, None, None, None, None) for d, p, j, n, mode, e in full], FACT_SCHEMA)


def counts(spark, table, version=None):
    return sorted((r.dia_transporte.day, r.cantidad) for r in table_scan(spark, table, version).collect())


def test_a_published_slice_reads_only_its_own_files(spark, target):
    rows = [(d, d, "TREN", "Sur", p, "X") for d in (1, 2) for p in ("Salta", "salta ", "", "Chaco")]
    prepared = prepare_fact(facts(spark, *rows, (1, 1, "TREN", "Sur", "Salta", "X")))
    assert PU.publish_prepared(prepared, target) == 9
    assert_same_rows(PU.read_published(spark, target), prepared)
    assert PU.published_parts(spark, target).count() == 4
    with pytest.raises(EmptyFrameError):
        PU.publish_prepared(prepared.limit(0), target)
    assert PU.read_published(spark, target).count() == 9
    # With all other files made unreadable, a slice can still be read.
    kept = {"Salta": 3, "salta ": 2}
    own = {p: prepared.select(PU._place(F.lit(p))).first()[0] for p in kept}
    for folder, _, names in os.walk(target):
        for name in names:
            if name.endswith(".parquet") and not folder.endswith(tuple(own.values())):
                os.remove(f"{folder}/.{name}.crc")
                with open(f"{folder}/{name}", "wb") as damaged:
                    damaged.write(b"unreadable")
    for province, n in kept.items():
        assert len(PU.read_published(spark, target, "2025-01-01", "2025-01-31", province).collect()) == n
    with pytest.raises(Exception):
        PU.read_published(spark, target).collect()


def test_every_choice_equals_a_run_of_its_own(spark, small_dir):
    prepared = prepare_fact(table_scan(spark, f"{small_dir}/ridership_fact.parquet"))
    every = DB.figures_of_every_choice(prepared).cache()
    offered = {(r.provincia, r.jurisdiccion) for r in every.select("provincia", "jurisdiccion").distinct().collect()}
    provinces = {r[0] for r in prepared.select("provincia").distinct().collect()}
    places = {r[0] for r in prepared.where("provincia = 'Buenos Aires'").select("jurisdiccion").distinct().collect()}
    assert offered == {("Todas", "Todas")} | {(p, "Todas") for p in provinces} | {("Buenos Aires", j) for j in places}
    for province, jurisdiction in [("Todas", "Todas"), ("Buenos Aires", "Todas"), ("Buenos Aires", min(places)), (min(provinces), "Todas")]:
        alone = DB.slice_figures(filter_geography(prepared, province, jurisdiction), None, None, province)
        want = rows_of(alone.where("seccion in ('kpi', 'tendencia', 'clima', 'semana', 'operador')"))
        got = every.where((F.col("provincia") == province) & (F.col("jurisdiccion") == jurisdiction))
        assert rows_of(got, alone.columns) == want
    every.unpersist()
