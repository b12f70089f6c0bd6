"""Queries against independent DuckDB SQL over the same tables (sf0.01)."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from ridelake.operators import analytics, carriers, cleaning, local_weather, preparation, quality, reports, weather
from ridelake.plans import  jobs, published
from ridelake.sources import tables, weather_archive
from tests.compare import sorted_tuples

ORACLES = {
    "prepare_fact": preparation.PREPARED_FACT_SQL,
    "filter_date_range": preparation.FILTER_DATE_RANGE_SQL,
    "filter_geography": preparation.FILTER_GEOGRAPHY_SQL,
    "daily_totals": reports.DAILY_TOTALS_SQL,
    "rain_impact": reports.RAIN_IMPACT_SQL,
    "heat_threshold": reports.HEAT_THRESHOLD_SQL,
    "heat_impact": reports.HEAT_IMPACT_SQL,
    "weekend_impact": reports.WEEKEND_IMPACT_SQL,
    "leading_operator": reports.LEADING_OPERATOR_SQL,
    "leader_market_share": reports.LEADER_MARKET_SHARE_SQL,
    "daily_by_mode": reports.DAILY_BY_MODE_SQL,
    "mode_weather_mean": reports.MODE_WEATHER_MEAN_SQL,
    "weekday_profile": reports.WEEKDAY_PROFILE_SQL,
    "weekday_pivot": reports.WEEKDAY_PIVOT_SQL,
    "weekday_pivot_by_province": reports.WEEKDAY_PIVOT_BY_PROVINCE_SQL,
    "rolling_trend": reports.ROLLING_TREND_SQL,
    "top_operators": reports.TOP_OPERATORS_SQL,
    "operator_market_share": reports.OPERATOR_MARKET_SHARE_SQL,
    "top_lines_per_mode": reports.TOP_LINES_PER_MODE_SQL,
    "rain_impact_by_mode": reports.RAIN_IMPACT_BY_MODE_SQL,
    "province_mode_monthly": reports.PROVINCE_MODE_MONTHLY_SQL,
    "date_bounds": reports.DATE_BOUNDS_SQL,
    "province_values": reports.PROVINCE_VALUES_SQL,
    "jurisdiction_values": reports.JURISDICTION_VALUES_SQL,
    "kpi_by_province": reports.KPI_BY_PROVINCE_SQL,
    "kpi_summary": reports.KPI_SUMMARY_SQL,
    "clean_trips": cleaning.CLEAN_TRIPS_SQL,
    "filter_province_ci": cleaning.FILTER_PROVINCE_CI_SQL,
    "dedupe_ridership_latest": cleaning.DEDUPE_RIDERSHIP_LATEST_SQL,
    "fact_quality_checks": quality.FACT_QUALITY_CHECKS_SQL,
    "weather_correlation": analytics.WEATHER_CORRELATION_SQL,
    "payload_validation": weather_archive.PAYLOAD_VALIDATION_SQL,
    "weather_json_to_rows": weather_archive.HOURLY_READINGS_SQL,
    "daily_weather": weather.DAILY_WEATHER_SQL,
    "clean_weather": weather.CLEAN_WEATHER_SQL,
    "join_trips_weather": weather.JOIN_TRIPS_WEATHER_SQL,
    "row_count_audit": quality.ROW_COUNT_AUDIT_SQL,
    "table_scan": tables.TABLE_SCAN_SQL,
    "write_fact_replace": tables.TABLE_SCAN_SQL,
    "write_fact_append": tables.TABLE_SCAN_SQL,
    "write_fact_fail_if_exists": tables.TABLE_SCAN_SQL,
    "join_trips_weather_by_province": weather.JOIN_TRIPS_WEATHER_BY_PROVINCE_SQL,
    "stream_latest_counts": cleaning.DEDUPE_RIDERSHIP_LATEST_SQL,
    "stream_weather_daily": weather.DAILY_WEATHER_SQL,
    "operator_master": carriers.OPERATOR_MASTER_SQL,
    "service_gaps": carriers.SERVICE_GAPS_SQL,
    "local_weather_impact": local_weather.LOCAL_WEATHER_IMPACT_SQL,
    "reconcile_fact_days": quality.RECONCILE_DAYS_SQL,
    "publish_prepared_table": published.PUBLISHED_PARTS_SQL,
    "fill_weather_gaps": local_weather.FILL_WEATHER_GAPS_SQL,
    "plan_weather_requests": local_weather.MISSING_WEATHER_DAYS_SQL,
    "misspelt_operators": carriers.MISSPELT_OPERATORS_SQL,
    "suspicious_counts": carriers.SUSPICIOUS_COUNTS_SQL,
}

TABLES = ("ridership_raw", "ridership_files", "ingest_log", "stations", "weather_payloads", "ridership_fact", "network_stations", "network_payloads")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    want = [tuple(_plain(v) for v in r) for r in con.execute(ORACLES[name]).fetchall()]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    a, b = sorted_tuples(got), sorted_tuples(want)
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"


def test_approx_active_lines_within_tolerance(spark, tables):
    folder, con = tables
    got = {(r.mes, r.provincia): r.lineas for r in jobs.approx_active_lines(spark, folder).collect()}
    want = {(r[0], r[1]): r[2] for r in con.execute(analytics.APPROX_ACTIVE_LINES_SQL).fetchall()}
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact
