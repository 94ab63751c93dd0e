"""The query catalog: every job of the package as a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the operational tables as
``<table>.parquet``. Queries that need the warehouse build it (once per
session and source folder) in a scratch warehouse under the shared folder
(``spark.checkpoint.dir``), as the production pipeline does: warehouse loads
first, then the analysis reads the warehouse back. Queries that write return
what they wrote, read back.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions import delay as D
from flightmart.functions.cleanup import round_coordinate, trim_spaces
from flightmart.operators import effects as EF
from flightmart.operators import enrich as E
from flightmart.operators import keys as K
from flightmart.operators import model as M
from flightmart.operators import network as N
from flightmart.operators import passengers as P
from flightmart.operators import quality as Q
from flightmart.operators import reports as R
from flightmart.operators import timetable as TT
from flightmart.operators import traffic as TR
from flightmart.operators import transforms as T
from flightmart.plans import analysis as A
from flightmart.plans import loads as L
from flightmart.schemas import WAREHOUSE_TABLES
from flightmart.session import is_folder, newest_change, work_path
from flightmart.sources import messages as S
from flightmart.sources.tables import ParquetSource, count_rows, source_schema_check as _schema_check
from flightmart.sources.warehouse import ParquetWarehouse
from flightmart.streaming import loads as ST
from flightmart.streaming import log_counts as LC

# ---------------------------------------------------------------------------
# Shared, per-session state: one scratch warehouse per source folder.

_BUILDS: dict[tuple[str, str, int], dict] = {}
_BUILD_LOCK = threading.RLock()
_LOG = logging.getLogger(__name__)


def _source(source_dir: str) -> ParquetSource:
    return ParquetSource(source_dir)


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return _source(source_dir).read(spark, table)


def _build(spark: SparkSession, source_dir: str) -> dict:
    """The session's scratch-warehouse record for ``source_dir`` (callers hold the lock)."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), newest_change(spark, source_dir))
    if key not in _BUILDS:
        _BUILDS[key] = {"warehouse": ParquetWarehouse(work_path(spark, "warehouse")), "reports": {}}
    return _BUILDS[key]


def loaded_warehouse(spark: SparkSession, source_dir: str, jobs=L.BUILD_ORDER) -> tuple[ParquetWarehouse, dict]:
    """The session's warehouse for ``source_dir`` with ``jobs`` loaded once each."""
    with _BUILD_LOCK:
        build = _build(spark, source_dir)
        missing = [name for name in L.BUILD_ORDER if name in jobs and name not in build["reports"]]
        for report in L.build_warehouse(spark, _source(source_dir), build["warehouse"], missing):
            build["reports"][report.job] = report
        return build["warehouse"], build["reports"]


def analysis_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-flight analysis frame, built once per session from the warehouse and staged."""
    with _BUILD_LOCK:
        build = _build(spark, source_dir)
        if "features" not in build:
            warehouse, _ = loaded_warehouse(spark, source_dir, ("load_dim_airline", "load_dim_airport", "load_fact_flight"))
            path = work_path(spark, "features")
            A.delay_features(spark, warehouse).write.parquet(path)
            build["features"] = path
        return spark.read.parquet(build["features"])


def _model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.model_rows(analysis_features(spark, source_dir))


def _fitted_model(spark: SparkSession, source_dir: str):
    with _BUILD_LOCK:
        build = _build(spark, source_dir)
        if "model" not in build:
            build["model"] = M.fit_delay_model(_model_rows(spark, source_dir))
        return build["model"]


def _loaded_table(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    warehouse, _ = loaded_warehouse(spark, source_dir, (job,))
    target = L.LOAD_JOBS[job].target if job in L.LOAD_JOBS else "fact_booking"
    return warehouse.read(spark, target)


# ---------------------------------------------------------------------------
# Scalar features over source rows.


def time_of_day_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timetable arrival times as seconds since midnight."""
    s = _read(spark, source_dir, "flightschedule")
    return s.select("flightno", "arrival", D.time_of_day_seconds("arrival").alias("arrival_seconds"))


def _fact_flight_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.fact_flight(_read(spark, source_dir, "flight"), _read(spark, source_dir, "flightschedule"))


def scheduled_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's timetable arrival placed on its departure date."""
    f = _fact_flight_rows(spark, source_dir)
    return f.select(
        "flight_id", "departure", "schedule_arrival",
        D.scheduled_arrival("departure", "schedule_arrival").alias("schedule_arrival_full"),
    )


def delay_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's arrival delay against its scheduled arrival, in minutes."""
    f = _fact_flight_rows(spark, source_dir).withColumn(
        "schedule_arrival_full", D.scheduled_arrival("departure", "schedule_arrival")
    )
    return f.select(
        "flight_id", "arrival", "schedule_arrival_full",
        D.delay_minutes("arrival", "schedule_arrival_full").alias("delay_minutes"),
    )


def is_delayed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's delay and whether it is over 15 minutes."""
    d = delay_minutes(spark, source_dir)
    return d.select("flight_id", "delay_minutes", D.is_delayed("delay_minutes").alias("is_delayed"))


def departure_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour of each flight's actual departure."""
    f = _read(spark, source_dir, "flight")
    return f.select("flight_id", D.departure_hour("departure").alias("departure_hour"))


def departure_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday of each flight's actual departure, Monday 0."""
    f = _read(spark, source_dir, "flight")
    return f.select("flight_id", D.departure_weekday("departure").alias("weekday"))


def duration_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's actual block time in minutes."""
    f = _read(spark, source_dir, "flight")
    return f.select("flight_id", D.duration_minutes("departure", "arrival").alias("duration_minutes"))


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight departure and arrival as zone-less timestamps."""
    f = _source(source_dir).load(spark, "flight")
    return f.select(
        F.col("flight_id").cast("bigint").alias("flight_id"),
        D.parse_timestamp("departure").alias("departure"),
        D.parse_timestamp("arrival").alias("arrival"),
    )


def trim_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport names and codes with outer spaces removed."""
    a = _read(spark, source_dir, "airport")
    return a.select(
        "airport_id", trim_spaces("name").alias("name"), trim_spaces("iata").alias("iata"),
        trim_spaces("icao").alias("icao"),
    )


def cast_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport coordinates rounded to six decimal places."""
    g = _read(spark, source_dir, "airport_geo")
    return g.select(
        "airport_id", round_coordinate("latitude").alias("latitude"), round_coordinate("longitude").alias("longitude")
    )


# ---------------------------------------------------------------------------
# Scans, projections and transforms.


def jdbc_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole booking table with declared types; logs how many rows it holds."""
    return _counted(_read(spark, source_dir, "booking"), "booking")


def jdbc_scan_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking table read in 16 booking_id ranges (1 to 10,000,000 sets their width); logs its row count."""
    return _counted(_source(source_dir).read_ranges(spark, "booking", "booking_id", 1, 10_000_000, 16), "booking")


def _counted(rows: DataFrame, table: str) -> DataFrame:
    _LOG.info("%s: %d rows read", table, count_rows(rows))
    return rows


def booking_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """All bookings ordered by booking_id."""
    return T.booking_sorted(_read(spark, source_dir, "booking"))


def fact_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings of the first chunk, [55,000,000, 56,000,000), sorted by id."""
    return T.fact_booking(_read(spark, source_dir, "booking"), 55_000_000, 56_000_000)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """A five-row preview of the flight table."""
    return T.preview_rows(_read(spark, source_dir, "flight"), 5)


def rename_airline_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline rows under staging column names."""
    return T.rename_airline_columns(_read(spark, source_dir, "airline"))


def rename_airport_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport rows with name renamed to airport_name."""
    return T.rename_airport_columns(_read(spark, source_dir, "airport"))


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airlines with their base airport's name and geography."""
    tables = [_read(spark, source_dir, t) for t in ("airline", "airport", "airport_geo")]
    return T.dim_airline(*tables)


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports with their geography."""
    return T.dim_airport(_read(spark, source_dir, "airport"), _read(spark, source_dir, "airport_geo"))


def dim_airport_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports with geography, trimmed names and codes, rounded coordinates."""
    return T.dim_airport_clean(_read(spark, source_dir, "airport"), _read(spark, source_dir, "airport_geo"))


def dim_airplane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airplanes with their type."""
    return T.dim_airplane(_read(spark, source_dir, "airplane"), _read(spark, source_dir, "airplane_type"))


def dim_passenger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers with their details."""
    return T.dim_passenger(_read(spark, source_dir, "passenger"), _read(spark, source_dir, "passengerdetails"))


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension's columns."""
    return T.dim_employee(_read(spark, source_dir, "employee"))


def fact_flight_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight-log fact's 19 columns."""
    return T.fact_flight_log(_read(spark, source_dir, "flight_log"))


def fact_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights with their timetable."""
    return _fact_flight_rows(spark, source_dir)


def prefix_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport dimension with every column prefixed from_."""
    return T.prefix_columns(dim_airport(spark, source_dir), "from_")


def join_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight facts with origin airport columns."""
    return E.join_origin(_fact_flight_rows(spark, source_dir), dim_airport(spark, source_dir))


def join_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight facts with origin and destination airport columns."""
    airports = dim_airport(spark, source_dir)
    return E.join_destination(E.join_origin(_fact_flight_rows(spark, source_dir), airports), airports)


def route_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's route label from origin and destination cities."""
    j = join_destination(spark, source_dir)
    return j.select("flight_id", "from_city", "to_city", D.route_label("from_city", "to_city").alias("route"))


_AIRLINE_OUT = ("iata", "airlinename", "base_airport_id", "base_airport_name", "country", "latitude", "longitude", "city")


def join_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight facts with airline columns matched on the surrogate airline_key."""
    dim = _loaded_table(spark, source_dir, "load_dim_airline")
    facts = _fact_flight_rows(spark, source_dir).select("flight_id", "flightno", "airline_id")
    return E.join_airline(facts, dim, "airline_key", ("airline_key", *_AIRLINE_OUT))


def join_airline_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight facts with airline columns matched on the natural airline_id."""
    facts = _fact_flight_rows(spark, source_dir).select("flight_id", "flightno", "airline_id")
    return E.join_airline(facts, dim_airline(spark, source_dir), "airline_id", ("airline_id", *_AIRLINE_OUT))


def json_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline rows as JSON message payloads for the airline-dimension topic."""
    a = _read(spark, source_dir, "airline")
    return S.json_messages(a, S.AIRLINE_TOPIC, ["airline_id", "iata", "airlinename", "base_airport"])


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger dimension rows held to the dim_passenger declaration."""
    return K.conform_schema(dim_passenger(spark, source_dir), WAREHOUSE_TABLES["dim_passenger"].value_columns)


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport rows numbered 1..n in ascending airport_id (an empty target)."""
    a = _read(spark, source_dir, "airport")
    return K.with_surrogate_key(a, "airport_key", ["airport_id"], work_path(spark, "staging", "airport"), 0)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns each source table lacks."""
    return _schema_check(spark, _source(source_dir))


# ---------------------------------------------------------------------------
# Warehouse loads.


def _new_load(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, L.LoadReport]:
    """The target of one load into a new warehouse, and the load's report."""
    warehouse = ParquetWarehouse(work_path(spark, "warehouse"))
    report = L.run_named_load(spark, job, _source(source_dir), warehouse)
    return warehouse.read(spark, report.target), report


def _load_query(job: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return _new_load(spark, source_dir, job)[0]

    run.__name__ = job
    run.__doc__ = f"The warehouse table written by {job} into an empty target."
    return run


load_dim_airline = _load_query("load_dim_airline")
load_dim_airport = _load_query("load_dim_airport")
load_dim_airplane = _load_query("load_dim_airplane")
load_dim_passenger = _load_query("load_dim_passenger")
load_dim_employee = _load_query("load_dim_employee")
load_fact_flight_log = _load_query("load_fact_flight_log")
load_fact_flight = _load_query("load_fact_flight")


def load_fact_booking_chunked(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_booking after the chunked booking load with default chunks."""
    return _new_load(spark, source_dir, L.BOOKING_JOB)[0]


def booking_chunk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range and rows loaded of each chunk of the chunked booking load."""
    return L.chunk_report_frame(spark, _new_load(spark, source_dir, L.BOOKING_JOB)[1])


def _new_build(spark: SparkSession, source_dir: str) -> list[L.LoadReport]:
    return L.build_warehouse(spark, _source(source_dir), ParquetWarehouse(work_path(spark, "warehouse")))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight loads into a new warehouse, dimensions first; rows loaded per target table."""
    return L.load_summary_frame(spark, _new_build(spark, source_dir))


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per source table and rows written per target, for all eight loads into a new warehouse."""
    return L.row_count_audit_frame(spark, _new_build(spark, source_dir))


def load_dim_airport_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport dimension loaded twice into one new table; keys continue."""
    warehouse = ParquetWarehouse(work_path(spark, "warehouse"))
    for _ in range(2):
        L.run_load(spark, "load_dim_airport", _source(source_dir), warehouse)
    return warehouse.read(spark, "dim_airport")


def warehouse_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_flight read back from the warehouse with declared types."""
    warehouse, _ = loaded_warehouse(spark, source_dir, ("load_dim_airline", "load_dim_airport", "load_fact_flight"))
    return A.warehouse_scan(spark, warehouse)["fact_flight"]


def stage_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline rows copied under staging names into a new staging table dim_airline."""
    staging = ParquetWarehouse(work_path(spark, "staging_tables"))
    L.stage_airline(spark, _source(source_dir), staging)
    return staging.load(spark, "dim_airline").select("airline_id", "iata_code", "airline_name", "base_airport")


def publish_airline_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline rows under staging names published as JSON messages (to a text folder)."""
    staged = T.rename_airline_columns(_read(spark, source_dir, "airline"))
    messages = S.json_messages(staged, S.AIRLINE_TOPIC, ["airline_id", "iata_code", "airline_name", "base_airport"])
    folder = work_path(spark, "messages")
    S.publish_text(messages, folder)
    return S.read_published_text(spark, folder)


# Files that a micro-batch of a stream load takes at most.
STREAM_FILES = 64


def _stream_files(spark: SparkSession, source_dir: str, table: str) -> dict[str, str]:
    """Where a stream finds the files of a source table."""
    path = _source(source_dir).path(table)
    return {"source_folder": path} if is_folder(spark, path) else {"source_folder": source_dir, "file_glob": f"{table}.parquet"}


def _stream_into_new_warehouse(spark: SparkSession, source_dir: str, start, table: str, target: str) -> DataFrame:
    warehouse = ParquetWarehouse(work_path(spark, "warehouse"))
    checkpoint = work_path(spark, "checkpoints", target)
    files = _stream_files(spark, source_dir, table)
    query = start(spark, warehouse=warehouse, checkpoint=checkpoint, max_files_per_trigger=STREAM_FILES, **files)
    query.awaitTermination()
    return warehouse.read(spark, target)


def booking_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_booking after streaming the booking files in (restartable, exactly once)."""
    return _stream_into_new_warehouse(spark, source_dir, ST.booking_stream_load, "booking", "fact_booking")


def flight_log_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_flight_log after streaming the flight-log files in (restartable)."""
    return _stream_into_new_warehouse(spark, source_dir, ST.flight_log_stream_load, "flight_log", "fact_flight_log")


# ---------------------------------------------------------------------------
# Delay analysis.


def flight_delay_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-flight analysis frame built from the warehouse."""
    return analysis_features(spark, source_dir)


def feature_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model's features and label per analysis row."""
    return M.feature_select(analysis_features(spark, source_dir))


def fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model rows with missing features replaced by 0."""
    return _model_rows(spark, source_dir)


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model rows marked train or test (a fifth held out, repeatably)."""
    return M.train_test_split(_model_rows(spark, source_dir), work_path(spark, "split"))


def delay_model_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the delay classifier fitted on all model rows."""
    terms = M.model_terms(_fitted_model(spark, source_dir))
    return spark.createDataFrame(terms, "term string, coefficient double")


def delay_model_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every model row scored by the delay classifier."""
    scored = M.predict(_fitted_model(spark, source_dir), _model_rows(spark, source_dir))
    return scored.select("flight_id", "is_delayed", "probability", "prediction")


def delay_model_evaluate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out evaluation of the delay classifier: row counts and accuracy."""
    return M.evaluate_delay_model(_model_rows(spark, source_dir), work_path(spark, "split")).summary


def flight_log_change_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log entries per month and kind of change."""
    return R.flight_log_change_kinds(_read(spark, source_dir, "flight_log"))


def flight_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was planned for each changed flight at any time, from the change log."""
    return R.flight_version_history(_read(spark, source_dir, "flight_log"))


def booking_revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and revenue per airline and month, with subtotals."""
    return R.booking_revenue_report(*[_read(spark, source_dir, t) for t in ("booking", "flight", "airline")])


def _matched_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return TT.match_flights_to_timetable(_read(spark, source_dir, "flight"), _read(spark, source_dir, "flightschedule"))


def match_flights_to_timetable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's timetable departure and its delays against it."""
    return _matched_flights(spark, source_dir).select(
        "flight_id", "flightno", "scheduled_departure", "scheduled_arrival", "departure_delay_minutes", "arrival_delay_minutes"
    )


def missed_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connecting flights that passengers booked, and which of them were missed."""
    return TT.missed_connections(_read(spark, source_dir, "booking"), _matched_flights(spark, source_dir))


def inherited_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each departure's delay its airplane brought along, and where that began."""
    return TR.inherited_delay(_matched_flights(spark, source_dir))


def airplane_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of flights that claim one airplane at the same time."""
    return TR.airplane_double_bookings(_read(spark, source_dir, "flight"))


def peak_in_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most flights in the air at once per day, and when."""
    return TR.peak_in_air(_read(spark, source_dir, "flight"))


def timetable_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned departures per flight number and month: flown, cancelled, and flown off plan."""
    return TT.timetable_completion(_matched_flights(spark, source_dir), _read(spark, source_dir, "flightschedule"))


def delay_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What airline, origin, destination and hour each add to arrival delays."""
    return EF.delay_effects(_matched_flights(spark, source_dir))


def nearest_alternates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three airports nearest to each airport."""
    return N.nearest_alternates(_read(spark, source_dir, "airport"), _read(spark, source_dir, "airport_geo"))


def earliest_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest arrival everywhere when leaving the busiest airport at the start of 2026."""
    flight = _read(spark, source_dir, "flight")
    return N.earliest_arrivals(flight, N.busiest_origin(flight))


def distinct_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different passengers per route over twelve months, from sketches stored per month."""
    store = work_path(spark, "route-passengers")
    P.add_passengers(spark, store, _read(spark, source_dir, "booking"), _read(spark, source_dir, "flight"))
    return P.distinct_passengers(P.stored_passengers(spark, store))


def late_log_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log entries per day after streaming the log in, and how many of them came late."""
    work = work_path(spark, "log-counts")
    files = _stream_files(spark, source_dir, "flight_log")
    counting = LC.count_log_entries(
        spark, results=f"{work}/results", checkpoint=f"{work}/checkpoint", max_files_per_trigger=STREAM_FILES, **files
    )
    counting.awaitTermination()
    return LC.daily_log_counts(spark, f"{work}/results")


def delay_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of a late arrival for flights from July 2026 on; logs the accuracy where delays are known."""
    scored = TT.delay_forecast(_matched_flights(spark, source_dir))
    known = M.accuracy(scored.where(F.col("late").isNotNull()), "late").first()
    _LOG.info("delay forecast: accuracy %s over %d flights", known["accuracy"], known["rows"])
    return scored.select("flight_id", "scheduled_departure", "probability")


def delay_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay per route."""
    return R.delay_by_route(analysis_features(spark, source_dir))


def delay_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay per departure weekday."""
    return R.delay_by_weekday(analysis_features(spark, source_dir))


def delay_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay per airline name."""
    return R.delay_by_airline(analysis_features(spark, source_dir))


def delay_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay per departure hour."""
    return R.delay_by_hour(analysis_features(spark, source_dir))


def delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay counts in 50 equal-width bins."""
    return R.delay_histogram(analysis_features(spark, source_dir))


def delay_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of delays at 200 grid points."""
    return R.delay_density(analysis_features(spark, source_dir))


def delay_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delay percentiles."""
    return R.delay_percentiles(analysis_features(spark, source_dir))


def top_delayed_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten routes with the highest mean delay."""
    return R.top_delayed_routes(R.delay_by_route(analysis_features(spark, source_dir)))


def airline_delay_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline names ranked by mean delay."""
    return R.airline_delay_ranking(R.delay_by_airline(analysis_features(spark, source_dir)))


def delay_by_origin_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay and delayed share per origin airport."""
    return R.delay_by_origin_airport(analysis_features(spark, source_dir))


def delay_by_route_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay per route and departure month."""
    return R.delay_by_route_month(analysis_features(spark, source_dir))


def route_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of flights per route arriving within 15 minutes of schedule."""
    return R.route_on_time_rate(analysis_features(spark, source_dir))


def flight_load_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per flight against the airplane's capacity."""
    tables = [_read(spark, source_dir, t) for t in ("booking", "flight", "airplane")]
    return R.flight_load_factor(*tables)


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose reference to another source table is absent, per documented relation."""
    names = {t for rel in Q.RELATIONS for t in (rel[0], rel[2])}
    return Q.referential_integrity_report({t: _read(spark, source_dir, t) for t in names})


def delay_analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole delay analysis as one long (section, item, value) table."""
    warehouse, _ = loaded_warehouse(spark, source_dir, ("load_dim_airline", "load_dim_airport", "load_fact_flight"))
    features = analysis_features(spark, source_dir)
    return A.analysis_report(A.run_delay_analysis(spark, warehouse, work_path(spark, "analysis"), features))
