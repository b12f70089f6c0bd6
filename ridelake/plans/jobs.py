"""Named jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the tables
(``ridership_raw``, ``ridership_files``, ``ingest_log``, ``stations``,
``weather_payloads`` and ``ridership_fact``, one Parquet folder each) and
returns the result as a DataFrame.  Report jobs also take the slice to report on
(start_date, end_date, provincia, jurisdiccion); without it they cover the
whole prepared fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import analytics as A
from ridelake.operators import carriers as CR
from ridelake.operators import local_weather as LW
from ridelake.operators import lookups as L
from ridelake.operators import cleaning as CL
from ridelake.operators import quality as Q
from ridelake.operators import weather as WO
from ridelake.operators import reports as R
from ridelake.operators.cleaning import clean_trips as _clean_trips
from ridelake.operators.cleaning import dedupe_latest
from ridelake.operators.preparation import filter_date_range as _filter_date_range
from ridelake.operators.preparation import filter_geography as _filter_geography
from ridelake.operators.preparation import prepare_fact as _prepare_fact
from ridelake.operators.preparation import ALL, prepared_sums, repair_labels, slice_prepared, summed_rows
from ridelake.operators.weather import clean_weather as _clean_weather
from ridelake.operators.weather import daily_weather as _daily_weather
from ridelake.operators.weather import join_trips_weather as _join_trips_weather
from ridelake.operators.weather import (
    join_trips_weather_by_province as _join_trips_weather_by_province,
)
from ridelake.sources import delivered_files as D
from ridelake.sources import weather_archive as W
from ridelake.sources import weather_fetch as WF
from ridelake.streaming import jobs as S
from ridelake.plans import daily_summary as DS
from ridelake.plans import dashboard as DB
from ridelake.plans import deliveries as DE
from ridelake.plans import etl as E
from ridelake.plans import published as PU
from ridelake.schemas import FACT_SCHEMA, TRIP_COLUMNS
from ridelake.sources.tables import new_work_path, read_table, stored, table_path, write_fact
from ridelake.sources.tables import table_scan as _table_scan
from ridelake.sources.versions import merge_changes

FACT = "ridership_fact"
RAW = "ridership_raw"
PAYLOADS = "weather_payloads"
STATIONS = "stations"

CLEAN_TRIP_COLUMNS = (
    "source_file",
    "ingested_at",
    "dia_transporte",
    "nombre_empresa",
    "linea",
    "tipo_transporte",
    "jurisdiccion",
    "provincia",
    "municipio",
    "cantidad",
)


# --- inputs -----------------------------------------------------------------


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table of ``data_dir``."""
    return _table_scan(spark, table_path(data_dir, FACT))


def prepared(spark: SparkSession, data_dir: str, **cut) -> DataFrame:
    """The prepared fact table, or the slice of it that ``cut`` names.

    ``cut`` may hold start_date and end_date (both or neither), provincia
    and jurisdiccion.
    """
    return slice_prepared(_prepare_fact(fact(spark, data_dir)), **cut)


def sums(spark: SparkSession, data_dir: str, *columns: str, **cut) -> DataFrame:
    """Passengers of the prepared fact table per combination of ``columns``, or of the slice that ``cut`` names."""
    dated = ["dia_transporte"] if cut.get("start_date") is not None else []
    placed = ["provincia", "jurisdiccion"] if cut.get("provincia") not in (None, ALL) else []
    return slice_prepared(prepared_sums(fact(spark, data_dir), {*columns, *dated, *placed}), **cut)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered ridership rows of ``data_dir``."""
    return read_table(spark, data_dir, RAW)


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather archive responses of ``data_dir``."""
    return read_table(spark, data_dir, PAYLOADS)


def trips(spark: SparkSession, data_dir: str, provincia_filter: str | None = None) -> DataFrame:
    """Cleaned ridership rows."""
    return _clean_trips(raw(spark, data_dir), provincia_filter).select(*CLEAN_TRIP_COLUMNS)


# --- cleaning and value maps ------------------------------------------------


def title_case_labels(spark, data_dir):
    """Each distinct delivered province and municipality label next to its stripped, title-cased form."""
    return L.title_case_labels(raw(spark, data_dir))


def capitalize_labels(spark, data_dir):
    """Each distinct delivered jurisdiction and mode label next to its capitalised form."""
    return L.capitalize_labels(raw(spark, data_dir))


def parse_dayfirst_date(spark, data_dir):
    """Each distinct delivered day text next to the date it parses to (null when invalid)."""
    return L.parsed_dates(raw(spark, data_dir))


def coerce_counts(spark, data_dir):
    """Each distinct delivered passenger-count text next to the whole number it becomes."""
    return L.coerced_counts(raw(spark, data_dir))


def canonical_province(spark, data_dir):
    """Each stored province name next to its repaired name."""
    return L.province_map(fact(spark, data_dir))


def canonical_jurisdiction(spark, data_dir):
    """Each stored jurisdiction (null included) next to its repaired name."""
    return L.jurisdiction_map(fact(spark, data_dir))


def strip_line_prefix(spark, data_dir):
    """Each stored line name (null included) without the regional prefix."""
    return L.line_map(fact(spark, data_dir))


def repair_operator_name(spark, data_dir):
    """Each stored operator name (null included) with broken letters repaired, title-cased."""
    return L.operator_map(fact(spark, data_dir))


def calendar_attributes(spark, data_dir):
    """Weekday name, Spanish ordered label and weekend flag of every stored day."""
    return L.calendar_attributes(fact(spark, data_dir))


def rain_label(spark, data_dir):
    """Each stored daily rain amount (null included) labelled rainy or dry."""
    return L.rain_labels(fact(spark, data_dir))


def repair_dimension_values(spark, data_dir):
    """Every raw label of the six label columns, its repaired form and row count."""
    return L.repair_dimension_values(fact(spark, data_dir))


def clean_trips(spark, data_dir):
    """The delivered ridership rows, cleaned."""
    return trips(spark, data_dir)


def filter_province_ci(spark, data_dir, provincia_filter: str = "buenos aires"):
    """The cleaned rows of one province (matched ignoring case, before alias repair)."""
    return trips(spark, data_dir, provincia_filter)


def dedupe_ridership_latest(spark, data_dir):
    """The latest delivered version of every ridership record."""
    return dedupe_latest(raw(spark, data_dir))


# --- weather ----------------------------------------------------------------


def payload_validation(spark, data_dir):
    """Every archive response classified as usable or by why it is not."""
    return W.payload_validation(payloads(spark, data_dir))


def weather_json_to_rows(spark, data_dir):
    """One row per hour reading of every usable archive response."""
    return W.hourly_readings(payloads(spark, data_dir))


def daily_weather(spark, data_dir):
    """Daily weather of every station, later fetches overriding earlier ones hour by hour."""
    return _daily_weather(payloads(spark, data_dir))


def clean_weather(spark, data_dir, station_id: int | None = None):
    """Daily weather of one station (default: the smallest station id)."""
    return _clean_weather(payloads(spark, data_dir), station_id)


def join_trips_weather(spark, data_dir, station_id: int | None = None):
    """Cleaned ridership rows with the daily weather of their day."""
    return _join_trips_weather(trips(spark, data_dir), stored(clean_weather(spark, data_dir, station_id), "daily-weather"))


def join_trips_weather_by_province(spark, data_dir):
    """Cleaned ridership rows with the weather of the station serving their province."""
    return _join_trips_weather_by_province(
        trips(spark, data_dir),
        read_table(spark, data_dir, STATIONS),
        stored(_daily_weather(payloads(spark, data_dir)), "daily-weather"),
    )


def row_count_audit(spark, data_dir, station_id: int | None = None):
    """Row counts at each cleaning stage of the delivered batch, as one row."""
    return Q.row_count_audit(raw(spark, data_dir), clean_weather(spark, data_dir, station_id))


# --- fact table and reports -------------------------------------------------


def table_scan(spark, data_dir):
    """The stored fact table as read, day typed as a date."""
    return fact(spark, data_dir)


def prepare_fact(spark, data_dir, **cut):
    """The stored fact table prepared for reporting."""
    return prepared(spark, data_dir, **cut)


def filter_date_range(spark, data_dir, start_date="2024-03-01", end_date="2024-05-31"):
    """Prepared rows within an inclusive day range."""
    return _filter_date_range(prepared(spark, data_dir), start_date, end_date)


def filter_geography(spark, data_dir, provincia="Buenos Aires", jurisdiccion="Nacional"):
    """Prepared rows of one province and, for Buenos Aires, one jurisdiction."""
    return _filter_geography(prepared(spark, data_dir), provincia, jurisdiccion)


def date_bounds(spark, data_dir, **cut):
    """First and last prepared day."""
    return R.date_bounds(sums(spark, data_dir, "dia_transporte", **cut))


def province_values(spark, data_dir, **cut):
    """Repaired provinces offered for slicing, numbered in sorted order."""
    return R.province_values(sums(spark, data_dir, "provincia", **cut))


def jurisdiction_values(spark, data_dir, **cut):
    """Repaired Buenos Aires jurisdictions offered for slicing, numbered in sorted order."""
    return R.jurisdiction_values(sums(spark, data_dir, "provincia", "jurisdiccion", **cut))


def daily_totals(spark, data_dir, **cut):
    """Passengers, rain and maximum temperature per day."""
    return R.daily_totals(sums(spark, data_dir, "dia_transporte", "temp_max", "precipitacion_total", **cut))


def rain_impact(spark, data_dir, **cut):
    """Mean daily passengers on rainy and dry days, and the change in %."""
    return R.rain_impact(sums(spark, data_dir, "dia_transporte", "temp_max", "precipitacion_total", **cut))


def heat_threshold(spark, data_dir, **cut):
    """The hot-day threshold of the prepared table."""
    return R.heat_threshold(sums(spark, data_dir, "dia_transporte", "temp_max", "precipitacion_total", **cut))


def heat_impact(spark, data_dir, **cut):
    """Mean daily passengers on hot and cool days, and the change in %."""
    return R.heat_impact(sums(spark, data_dir, "dia_transporte", "temp_max", "precipitacion_total", **cut))


def weekend_impact(spark, data_dir, **cut):
    """Mean daily passengers on weekends and weekdays, and the change in %."""
    return R.weekend_impact(sums(spark, data_dir, "dia_transporte", "temp_max", "precipitacion_total", **cut))


def leading_operator(spark, data_dir, **cut):
    """The operator with the most passengers and its total."""
    return R.leading_operator(sums(spark, data_dir, "nombre_empresa", **cut))


def leader_market_share(spark, data_dir, **cut):
    """The leading operator's share of all passengers, in %."""
    return R.leader_market_share(sums(spark, data_dir, "nombre_empresa", **cut))


def daily_by_mode(spark, data_dir, **cut):
    """Passengers per day and transport mode."""
    return R.daily_by_mode(sums(spark, data_dir, "dia_transporte", "tipo_transporte", **cut))


def mode_weather_mean(spark, data_dir, **cut):
    """Mean passengers per record by mode on rainy and dry days."""
    return R.mode_weather_mean(sums(spark, data_dir, "tipo_transporte", "precipitacion_total", **cut))


def weekday_profile(spark, data_dir, **cut):
    """Mean daily passengers per weekday and mode."""
    return R.weekday_profile(sums(spark, data_dir, "dia_transporte", "tipo_transporte", **cut))


def weekday_pivot(spark, data_dir, **cut):
    """Mode by weekday matrix of mean daily passengers."""
    return R.weekday_pivot(sums(spark, data_dir, "dia_transporte", "tipo_transporte", **cut))


def rolling_trend(spark, data_dir, **cut):
    """Per mode, the trailing mean of the last seven daily totals."""
    return R.rolling_trend(sums(spark, data_dir, "dia_transporte", "tipo_transporte", **cut))


def top_operators(spark, data_dir, **cut):
    """The ten operators with the most passengers, ranked."""
    return R.top_operators(sums(spark, data_dir, "nombre_empresa", **cut))


def kpi_summary(spark, data_dir, **cut):
    """The four headline indicators in one row."""
    return R.kpi_summary(sums(spark, data_dir, "dia_transporte", "temp_max", "precipitacion_total", **cut), sums(spark, data_dir, "nombre_empresa", **cut))


def kpi_by_province(spark, data_dir, **cut):
    """The four headline indicators for every province."""
    return R.kpi_by_province(sums(spark, data_dir, "provincia", "dia_transporte", "temp_max", "precipitacion_total", **cut), sums(spark, data_dir, "provincia", "nombre_empresa", **cut))


def rain_impact_by_mode(spark, data_dir, **cut):
    """Rain impact on daily passengers for each mode."""
    return R.rain_impact_by_mode(prepared(spark, data_dir, **cut))


def operator_market_share(spark, data_dir, **cut):
    """Every operator's total, share and rank."""
    return R.operator_market_share(sums(spark, data_dir, "nombre_empresa", **cut))


def top_lines_per_mode(spark, data_dir, **cut):
    """The ten busiest lines of each mode."""
    return R.top_lines_per_mode(sums(spark, data_dir, "tipo_transporte", "linea", **cut))


def province_mode_monthly(spark, data_dir, **cut):
    """Monthly passengers, active days and rows by province and mode."""
    return R.province_mode_monthly(prepared(spark, data_dir, **cut))


def weekday_pivot_by_province(spark, data_dir, **cut):
    """The mode by weekday matrix for every province."""
    return R.weekday_pivot_by_province(sums(spark, data_dir, "dia_transporte", "provincia", "tipo_transporte", **cut))


def weather_correlation(spark, data_dir, **cut):
    """Correlation of daily passengers with rain and with maximum temperature."""
    return A.weather_correlation(prepared(spark, data_dir, **cut))


def ridership_weather_regression(spark, data_dir, **cut):
    """Least-squares effects of rain, maximum temperature and weekend on daily passengers."""
    return A.ridership_weather_regression(prepared(spark, data_dir, **cut))


def approx_heat_threshold(spark, data_dir, **cut):
    """The hot-day threshold from approximate quantiles."""
    return A.approx_heat_threshold(prepared(spark, data_dir, **cut))


def approx_active_lines(spark, data_dir, **cut):
    """Approximate distinct active lines per month and province."""
    return A.approx_active_lines(prepared(spark, data_dir, **cut))


def demand_forecast(spark, data_dir, **cut):
    """Seasonal forecast of daily passengers per mode for the coming week."""
    return A.demand_forecast(prepared(spark, data_dir, **cut))


def operator_master(spark, data_dir, **cut):
    """The operators with all spellings of their names and their passengers."""
    return CR.operator_master(sums(spark, data_dir, "nombre_empresa", **cut))


def service_gaps(spark, data_dir, **cut):
    """Runs of days on which a line that runs before and after carried nobody."""
    return CR.service_gaps(prepared(spark, data_dir, **cut))


def local_weather_impact(spark, data_dir, **cut):
    """Rain and heat impact of every province, with the weather of its own station."""
    daily = _daily_weather(read_table(spark, data_dir, "network_payloads"))
    return LW.local_weather_impact(prepared(spark, data_dir, **cut), read_table(spark, data_dir, "network_stations"), daily)


def fill_weather_gaps(spark, data_dir, max_days: int = 3, **cut):
    """Every prepared row with its province's weather, from the nearest day where the archive has a gap."""
    daily = _daily_weather(read_table(spark, data_dir, "network_payloads"))
    return WO.fill_weather_gaps(prepared(spark, data_dir, **cut).select(*TRIP_COLUMNS), read_table(spark, data_dir, "network_stations"), daily, max_days)


def plan_weather_requests(spark, data_dir, first_day="2025-01-01", last_day="2025-12-31"):
    """The archive requests still needed to complete every station's weather."""
    daily = _daily_weather(read_table(spark, data_dir, "network_payloads"))
    return WO.missing_weather_days(read_table(spark, data_dir, "network_stations"), daily, first_day, last_day)


def misspelt_operators(spark, data_dir, **cut):
    """Operators whose names are probably misspellings of a busier operator's."""
    return CR.misspelt_operators(sums(spark, data_dir, "nombre_empresa", **cut))


def suspicious_counts(spark, data_dir):
    """Delivered daily counts far from what their line usually carries on that weekday, with their files."""
    return CR.suspicious_counts(repair_labels(_clean_trips(dedupe_latest(raw(spark, data_dir)))))


def reconcile_fact_days(spark, data_dir):
    """Per day, rows and passengers by which the stored fact table differs from the latest deliveries."""
    return Q.reconcile_days(fact(spark, data_dir), _clean_trips(dedupe_latest(raw(spark, data_dir))))


def fact_quality_checks(spark, data_dir):
    """Rows or days of the stored fact table breaking each quality rule."""
    return Q.fact_quality_checks(fact(spark, data_dir))


# --- delivered files --------------------------------------------------------

FILES = "ridership_files"
INGEST_LOG = "ingest_log"


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivered file lines of ``data_dir``."""
    return read_table(spark, data_dir, FILES)


def ingest_ridership_files(spark, data_dir):
    """One text row per data line of every accepted delivered file."""
    return D.parse_delivered_lines(files(spark, data_dir))


def detect_file_encoding(spark, data_dir):
    """Per delivered file: encoding, byte-order mark and line count."""
    return D.detect_file_encoding(files(spark, data_dir))


def quarantine_bad_lines(spark, data_dir):
    """Lines with more fields than their file's header."""
    return D.quarantine_bad_lines(files(spark, data_dir))


def ingest_file_inventory(spark, data_dir):
    """Per delivered file: encoding, header check and line counts by kind."""
    return D.ingest_file_inventory(files(spark, data_dir))


# --- loads and writes -------------------------------------------------------


def _write_job(spark, data_dir, label: str, mode: str):
    """Write the fact rows to a new table in ``mode`` and read the table back."""
    target = new_work_path(spark, label)
    source = fact(spark, data_dir)
    if mode == "append":
        in_2024 = F.col("dia_transporte") <= F.lit("2024-12-31").cast("date")
        write_fact(source.where(in_2024), target, "replace", check_empty=False)
        write_fact(source.where(~F.coalesce(in_2024, F.lit(False))), target, "append")
    else:
        write_fact(source, target, mode)
    return _table_scan(spark, target)


def write_fact_replace(spark, data_dir):
    """Replace a stored fact table with the fact rows and read it back."""
    return _write_job(spark, data_dir, "write_fact_replace", "replace")


def write_fact_append(spark, data_dir):
    """Store the 2024 rows, append the others, and read the table back."""
    return _write_job(spark, data_dir, "write_fact_append", "append")


def write_fact_fail_if_exists(spark, data_dir):
    """Create a new stored fact table (failing if it exists) and read it back."""
    return _write_job(spark, data_dir, "write_fact_fail_if_exists", "fail")


def etl_load_fact(spark, data_dir, station_id: int | None = None):
    """Whole load from delivered lines and weather responses into a new fact table."""
    target = new_work_path(spark, "etl_load_fact")
    E.load_fact(files(spark, data_dir), payloads(spark, data_dir), target, station_id)
    return _table_scan(spark, target)


def new_fact_rows(spark, data_dir, station_id: int | None = None) -> DataFrame:
    """The delivered ridership batch as fact rows with its days' weather."""
    batch = _clean_trips(raw(spark, data_dir)).drop("source_file", "ingested_at")
    return E.build_fact(batch, stored(clean_weather(spark, data_dir, station_id), "daily-weather"))


def upsert_fact_by_day(spark, data_dir, station_id: int | None = None):
    """Merge the delivered batch into a copy of the stored fact table, replacing covered days."""
    target = new_work_path(spark, "upsert_fact_by_day")
    E.store_fact(fact(spark, data_dir), target)
    batch = new_fact_rows(spark, data_dir, station_id)
    E.upsert_fact_by_day(spark, batch, target)
    return _table_scan(spark, target)


def backfill_fact_weather(spark, data_dir, station_id: int | None = None):
    """Give a copy of the stored fact table the weather that its days lack."""
    target = new_work_path(spark, "backfill_fact_weather")
    E.store_fact(fact(spark, data_dir), target)
    E.backfill_weather(spark, clean_weather(spark, data_dir, station_id), target)
    return _table_scan(spark, target)


def load_multiline_files(spark, data_dir):
    """Load delivered files whose quoted fields hold line breaks; rows without a readable day are set aside."""
    loaded = E.load_multiline_files(read_table(spark, data_dir, "multiline_files"), new_work_path(spark, "load_multiline_files"))
    return loaded.select("source_file", "line_no", *[c for c in CLEAN_TRIP_COLUMNS if c not in ("source_file", "ingested_at")])


def resume_ingest(spark, data_dir):
    """Delivered files that still need loading, from the load attempts recorded so far."""
    return E.pending_files(files(spark, data_dir), read_table(spark, data_dir, INGEST_LOG))


# --- streams ----------------------------------------------------------------


def _stream_job(spark, data_dir, label, table, start, view):
    """Run a stream over a stored table until it is drained, then read its current state."""
    root = new_work_path(spark, label)
    query = start(spark, table_path(data_dir, table), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return view(spark, f"{root}/table")


def stream_daily_by_mode(spark, data_dir):
    """Stream the delivered rows through to current daily totals per mode."""
    return _stream_job(spark, data_dir, "stream_daily_by_mode", RAW, S.start_daily_by_mode, S.daily_by_mode_view)


def stream_latest_counts(spark, data_dir):
    """Stream the delivered rows through to the latest version of each record."""
    return _stream_job(spark, data_dir, "stream_latest_counts", RAW, S.start_latest_counts, S.latest_counts_view)


def stream_weather_daily(spark, data_dir):
    """Stream the archive responses through to current per-station daily weather."""
    return _stream_job(
        spark, data_dir, "stream_weather_daily", PAYLOADS, S.start_weather_daily, S.weather_daily_view
    )


def stream_ingest_files(spark, data_dir):
    """Stream the delivered file lines through to current parsed rows."""
    return _stream_job(spark, data_dir, "stream_ingest_files", FILES, S.start_ingest_files, S.ingest_files_view)


def stream_kpi_summary(spark, data_dir, station_id: int | None = None):
    """Stream the delivered rows through to the current headline indicators."""
    weather = stored(clean_weather(spark, data_dir, station_id), "daily-weather")
    return _stream_job(spark, data_dir, "stream_kpi_summary", RAW, S.start_kpis, lambda s, t: S.kpis_view(s, t, weather))


def stream_load_fact(spark, data_dir, station_id: int | None = None):
    """Stream delivered rows and weather responses into the fact table, in any order."""
    root = new_work_path(spark, "stream_load_fact")
    trips_stream = S.start_fact_trips(spark, table_path(data_dir, RAW), f"{root}/trips", f"{root}/trips-checkpoint")
    weather_stream = S.start_weather_daily(spark, table_path(data_dir, PAYLOADS), f"{root}/weather", f"{root}/weather-checkpoint")
    trips_stream.awaitTermination()
    weather_stream.awaitTermination()
    station = station_id if station_id is not None else WO.default_station(payloads(spark, data_dir))
    return S.fact_view(spark, f"{root}/trips", f"{root}/weather", station)


def stream_rolling_trend(spark, data_dir):
    """Stream the delivered rows through to every mode's current seven-day trend."""
    return _stream_job(spark, data_dir, "stream_rolling_trend", RAW, S.start_rolling_trend, S.rolling_trend_view)


# --- tables that follow the deliveries ------------------------------------------


def fact_version_history(spark, data_dir):
    """Merge each month's deliveries into a stored table, and tell what every version knew of each month of travel."""
    target = new_work_path(spark, "fact_version_history")
    received = {}
    for month, delivery in DE.monthly_deliveries(raw(spark, data_dir)):
        received[DE.merge_delivery(spark, delivery, target)] = month
    if not received:
        return spark.createDataFrame([], "entrega date, mes date, filas bigint, cantidad bigint")
    merge_changes(spark, target)
    named = spark.createDataFrame(list(received.items()), "version int, entrega date")
    return DE.monthly_totals_by_version(spark, target).join(named, "version").select("entrega", "mes", "filas", "cantidad")


def refresh_daily_summary(spark, data_dir):
    """Merge each month's deliveries into a stored table and keep its daily summary in step; the final summary."""
    target = new_work_path(spark, "refresh_daily_summary")
    keys, merged = ["dia_transporte", *DS.PLACE_AND_OPERATOR], None
    for _, delivery in DE.monthly_deliveries(raw(spark, data_dir)):
        merged = DE.merge_delivery(spark, delivery, target)
        DS.refresh_daily_summary(spark, target)
    if merged is None:
        return summed_rows(_prepare_fact(spark.createDataFrame([], FACT_SCHEMA)), keys)
    return summed_rows(DS.daily_summary(spark, target), keys)


def publish_prepared_table(spark, data_dir):
    """Store the prepared table by month and province, and list what was published."""
    target = new_work_path(spark, "publish_prepared_table")
    PU.publish_prepared(prepared(spark, data_dir), target)
    return PU.published_parts(spark, target)


def precompute_dashboard(spark, data_dir):
    """The dashboard's figures for every province and jurisdiction that it offers."""
    return DB.figures_of_every_choice(prepared(spark, data_dir))


# --- added jobs ---------------------------------------------------------------


def ingest_pending_files(spark, data_dir):
    """Load the delivered files that have no committed attempt; return this run's log entries.

    The recorded attempts come from ``ingest_log``; new log entries and the
    loaded rows go to a fresh folder of this run.
    """
    root = new_work_path(spark, "ingest_pending_files")
    history = read_table(spark, data_dir, INGEST_LOG)
    run_id = history.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1
    return E.load_pending_files(spark, files(spark, data_dir), root, run_id, history)


def slice_report(spark, data_dir, **cut):
    """The whole dashboard refresh for the unfiltered prepared table."""
    return DB.slice_report(prepared(spark, data_dir, **cut))


def slice_report_filtered(spark, data_dir, start_date="2024-03-01", end_date="2024-05-31", provincia="Buenos Aires"):
    """Every figure of the dashboard refresh for a day range and a province, one per row."""
    return DB.slice_figures(prepared(spark, data_dir), start_date, end_date, provincia)


def weather_fetch(spark, data_dir):
    """Monthly requests for every station over the archived span, served from the archive or fetched."""
    archive = payloads(spark, data_dir)
    span = archive.agg(F.min("start_date").alias("a"), F.max("end_date").alias("b"))
    first = span.select(F.to_date("a")).scalar()
    last = span.select(F.to_date("b")).scalar()
    requests = WF.monthly_requests(read_table(spark, data_dir, STATIONS), first, last)
    return WF.fetch_into_table(requests, archive, new_work_path(spark, "weather_fetch"))


# --- single steps of the cleaning and loading ---------------------------------

TABLES = ("ridership_raw", "ridership_files", "ingest_log", "stations", "weather_payloads", "ridership_fact")


def lowercase_columns(spark, data_dir):
    """Delivered ridership rows with lower-case column names."""
    return CL.lowercase_columns(raw(spark, data_dir))


def drop_optional_columns(spark, data_dir):
    """Delivered rows without the provisional-data flag; provisional rows stay."""
    return CL.drop_optional_columns(CL.lowercase_columns(raw(spark, data_dir)))


def fill_missing_labels(spark, data_dir):
    """Delivered rows with missing provinces, municipalities and jurisdictions filled."""
    df = raw(spark, data_dir).transform(CL.lowercase_columns).transform(CL.nulls_from_tokens)
    return CL.fill_missing_labels(df)


def drop_invalid_dates(spark, data_dir):
    """Delivered rows with a valid day-first day, the day parsed."""
    df = raw(spark, data_dir).transform(CL.lowercase_columns).transform(CL.nulls_from_tokens)
    return CL.drop_invalid_dates(CL.parse_days(df))


def exclude_mode(spark, data_dir):
    """Stored fact rows without boats; rows without a mode stay."""
    return CL.exclude_boats(fact(spark, data_dir))


def hour_to_day(spark, data_dir):
    """Every hour text of the readable archive responses with its timestamp and day."""
    return W.hour_texts(payloads(spark, data_dir))


def round_temperatures(spark, data_dir):
    """Daily temperatures of every station before and after rounding to one decimal."""
    return WO.temperature_rounding(payloads(spark, data_dir))


def percent_change(spark, data_dir, **cut):
    """Rain, heat and weekend impacts of the whole prepared table as (group, base, change) rows."""
    return R.impact_changes(prepared(spark, data_dir, **cut))


def dimension_values(spark, data_dir, **cut):
    """Provinces and Buenos Aires jurisdictions offered for slicing, numbered in sorted order."""
    return R.filter_values(sums(spark, data_dir, "provincia", "jurisdiccion", **cut))


def empty_guard(spark, data_dir):
    """Rows of each input table and whether it is empty, as the loads check before writing."""
    counts = [
        read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(t).alias("tabla"), "filas"
        )
        for t in TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("vacia", F.col("filas") == 0)
