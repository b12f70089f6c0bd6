"""Physical plan shape: broadcasts, top-k, pruning and narrow preparation."""

import pytest

from ridelake.plans import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def d(medium_dir):
    return medium_dir


def test_weather_join_broadcasts_and_trips_do_not_shuffle(spark, d):
    text = formatted(jobs.join_trips_weather(spark, d))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_top_operators_is_a_top_k(spark, d):
    assert "TakeOrderedAndProject" in formatted(jobs.top_operators(spark, d))


def test_reports_read_only_needed_columns(spark, d):
    text = formatted(jobs.rain_impact(spark, d))
    for line in text.splitlines():
        if line.startswith("ReadSchema") and "ridership" not in line:
            assert "municipio" not in line and "linea" not in line


def test_preparation_is_narrow(spark, d):
    text = formatted(jobs.prepare_fact(spark, d))
    assert "Exchange" not in text and "Join" not in text


def test_results_do_not_depend_on_partitioning(spark, d):
    from tests.compare import rows_of

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [rows_of(jobs.kpi_by_province(spark, d)), rows_of(jobs.daily_weather(spark, d))]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [rows_of(jobs.kpi_by_province(spark, d)), rows_of(jobs.daily_weather(spark, d))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


JVM_ONLY = (
    "clean_trips", "prepare_fact", "kpi_summary", "kpi_by_province", "rolling_trend", "weekday_pivot",
    "daily_weather", "join_trips_weather", "ingest_ridership_files", "dedupe_ridership_latest",
    "operator_market_share", "fact_quality_checks", "repair_dimension_values",
)


@pytest.mark.parametrize("name", JVM_ONLY)
def test_jobs_run_without_python_workers(spark, d, name):
    plan = plan_of(getattr(jobs, name)(spark, d))
    for node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def fact_scans(df):
    return sum(line.startswith("Location") and "ridership_fact" in line for line in formatted(df).splitlines())


def test_quality_checks_scan_the_table_three_times(spark, d):
    assert 1 <= fact_scans(jobs.fact_quality_checks(spark, d)) <= 3


def test_dashboard_reads_stored_slices(spark, d):
    assert fact_scans(jobs.slice_report(spark, d)) == 0
