"""Analytics jobs checked against brute-force computations on the collected days."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.operators import analytics as A
from ridelake.operators import reports as R
from ridelake.operators.preparation import filter_date_range, prepare_fact
from ridelake.sources.tables import table_scan
from tests.test_reports import SLICE_ROWS, make_slice


@pytest.fixture(scope="module")
def prepared(spark, medium_dir):
    return prepare_fact(table_scan(spark, f"{medium_dir}/ridership_fact.parquet"))


def _quantile(values, q):
    return float(np.quantile(np.array(sorted(values)), q))


def test_approx_threshold_within_neighbouring_quantiles(prepared):
    winter = filter_date_range(prepared, "2024-06-01", "2024-08-31")
    days = [r.temp_max for r in R.daily_totals(winter).collect() if r.temp_max is not None]
    assert max(days) <= 30
    (row,) = A.approx_heat_threshold(winter).collect()
    assert _quantile(days, 0.79) <= row.umbral_calor <= _quantile(days, 0.81)
    (exact,) = R.heat_threshold(winter).collect()
    assert exact.umbral_calor == pytest.approx(_quantile(days, 0.8))


def test_approx_threshold_small_and_hot_slices(spark):
    rows = [r for r in SLICE_ROWS if r[0] != dt.date(2025, 1, 4)]
    (small,) = A.approx_heat_threshold(make_slice(spark, rows)).collect()
    assert small.umbral_calor == pytest.approx(29.2)
    (hot,) = A.approx_heat_threshold(make_slice(spark, SLICE_ROWS)).collect()
    assert hot.umbral_calor == 30.0
    (empty,) = A.approx_heat_threshold(make_slice(spark, SLICE_ROWS).where(F.lit(False))).collect()
    assert empty.umbral_calor is None


def test_regression_matches_least_squares(prepared):
    days = R.day_totals(prepared).where("lluvia IS NOT NULL AND temp_max IS NOT NULL").toPandas()
    x = np.column_stack([np.ones(len(days)), days.lluvia, days.temp_max, days.es_finde.astype(float)])
    y = days.pasajeros.astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.term: r.coef for r in A.ridership_weather_regression(prepared).collect()}
    for term, b in zip(A.REGRESSION_TERMS, beta):
        assert got[term] == pytest.approx(b, rel=1e-6, abs=1e-6)
    assert got["r2"] == pytest.approx(r2, rel=1e-6)


def test_regression_without_unique_solution(spark):
    rows = [(dt.date(2025, 1, 6), "Tren", "A", 10, 0.0, 20.0), (dt.date(2025, 1, 7), "Tren", "A", 12, 0.0, 20.0)]
    got = {r.term: r.coef for r in A.ridership_weather_regression(make_slice(spark, rows)).collect()}
    assert all(got[t] is None for t in A.REGRESSION_TERMS)


def forecast_days(rainy_total):
    """Four weeks of one mode: 100 passengers on dry days, ``rainy_total`` on the rainy ones of every other week."""
    first = dt.date(2025, 1, 4)
    return [(first + dt.timedelta(days=i), "Tren", "A", rainy_total if i // 7 % 2 else 100, 5.0 if i // 7 % 2 else 0.0, 20.0) for i in range(28)]


def test_forecast_expects_usual_weather(spark):
    got = A.demand_forecast(make_slice(spark, forecast_days(50))).collect()
    assert len(got) == 7 and {r.dia_transporte for r in got} == {dt.date(2025, 2, 1) + dt.timedelta(days=i) for i in range(7)}
    # February has no history, so no rain is expected and dry days return.
    assert all(r.efecto_lluvia == pytest.approx(0.5) and r.pronostico == pytest.approx(100) for r in got)


def test_forecast_without_rain_effect_is_the_weekday_mean(spark):
    assert all(r.pronostico == pytest.approx(100) for r in A.demand_forecast(make_slice(spark, forecast_days(100))).collect())
