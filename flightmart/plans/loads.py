"""Warehouse loads: scan, transform, conform, key and append, with row-count audits.

Each load reads its source tables with declared types, checks that they hold
the columns it needs, builds the target rows, holds them to the target's
declared schema (types and string lengths; a violation fails the load before
anything is written), numbers them with dense surrogate keys continuing after
the target's largest key, and appends them. Loads report rows read per source
table and rows written. Rerunning a load appends the rows again.

Every finished load (and every booking chunk) is recorded in a small ledger
table in the warehouse with its row count and the largest key it leaves; the
next load reads the target only for keys above that figure.

Bookings load in consecutive ``booking_id`` chunks, one write per chunk. Each
chunk is written as its own batch partition of ``fact_booking`` and recorded
in the ledger when it completes, so a stopped load can be resumed: finished
chunks are skipped and an unfinished chunk's batch is replaced as a whole. How
a run cuts its chunks is recorded before it writes, and resuming keeps to that.
Independent loads run concurrently: the dimensions together, then the facts.
"""

from __future__ import annotations

import datetime as _dt
import logging
import threading
import uuid
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators import transforms as T
from flightmart.operators.keys import conform_schema, ranked_rows, stored_row_position
from flightmart.schemas import WAREHOUSE_TABLES
from flightmart.session import remove_own_folder, work_path
from flightmart.sources.tables import check_columns, count_rows, require_columns, with_declared_types
from flightmart.sources.warehouse import declared_select

LEDGER_TABLE = "_load_ledger"
CHUNKING_TABLE = "_load_chunking"
_LEDGER_LOCK = threading.Lock()
_CHUNK = "_fm_chunk"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadJob:
    """A warehouse load: its sources, its target and the transform between them."""

    name: str
    target: str
    sources: tuple[str, ...]
    transform: Callable[..., DataFrame]
    # Rows of the target may be exact copies of each other (the flight log
    # stores some entries twice); their stored position spreads them out.
    copies_possible: bool = False


LOAD_JOBS: dict[str, LoadJob] = {
    job.name: job
    for job in (
        LoadJob("load_dim_airline", "dim_airline", ("airline", "airport", "airport_geo"), T.dim_airline),
        LoadJob("load_dim_airport", "dim_airport", ("airport", "airport_geo"), T.dim_airport),
        LoadJob("load_dim_airplane", "dim_airplane", ("airplane", "airplane_type"), T.dim_airplane),
        LoadJob("load_dim_passenger", "dim_passenger", ("passenger", "passengerdetails"), T.dim_passenger),
        LoadJob("load_dim_employee", "dim_employee", ("employee",), T.dim_employee),
        LoadJob("load_fact_flight_log", "fact_flight_log", ("flight_log",), T.fact_flight_log, True),
        LoadJob("load_fact_flight", "fact_flight", ("flight", "flightschedule"), T.fact_flight),
    )
}

# The chunked booking load's defaults: ids from 55,000,000 below 55,099,798 in
# chunks of 1,000,000 (the last chunk is not clipped to the stop value).
BOOKING_CHUNK_START = 55_000_000
BOOKING_CHUNK_STOP = 55_099_798
BOOKING_CHUNK_STEP = 1_000_000
BOOKING_JOB = "load_fact_booking_chunked"

# Tables that a database is asked for in ranges of this column, each by its own task.
PARALLEL_READS = {"booking": "booking_id"}

# Dimensions first, then facts.
BUILD_ORDER = (
    "load_dim_airline",
    "load_dim_airport",
    "load_dim_airplane",
    "load_dim_passenger",
    "load_dim_employee",
    "load_fact_flight_log",
    "load_fact_flight",
    BOOKING_JOB,
)


@dataclass(frozen=True)
class ChunkReport:
    chunk_start: int
    chunk_end: int
    rows_loaded: int


@dataclass
class LoadReport:
    """What a load read and wrote."""

    job: str
    target: str
    rows_read: dict[str, int]
    rows_loaded: int
    run_id: str
    chunks: list[ChunkReport] = field(default_factory=list)


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def read_sources(spark: SparkSession, source, tables) -> tuple[list[DataFrame], dict[str, int]]:
    """Source frames with declared types and their row counts; fails on a missing column."""
    stored = {t: source.load(spark, t) for t in tables}
    check_columns(stored)
    frames = [source.read_parallel(spark, t, PARALLEL_READS[t]) if t in PARALLEL_READS else with_declared_types(stored[t], t) for t in tables]
    return frames, {t: count_rows(df) for t, df in zip(tables, frames)}


def _keyed_rows(
    spark: SparkSession, rows: DataFrame, target: str, start_after: int, staging: str, salted: bool
) -> tuple[DataFrame, int]:
    """Target rows with surrogate keys after ``start_after``, and how many there are."""
    spec = WAREHOUSE_TABLES[target]
    conformed = conform_schema(rows, spec.value_columns)
    salt = None
    if salted:
        position = stored_row_position(conformed)
        if position is not None:
            conformed = conformed.withColumn("_fm_salt", position)
            salt = "_fm_salt"
    keyed, n = ranked_rows(conformed, spec.key, spec.order_by, staging, start_after, salt)
    return declared_select(keyed, target), n


def run_load(
    spark: SparkSession, job: LoadJob | str, source, warehouse, run_id: str | None = None
) -> LoadReport:
    """Run one warehouse load: read, transform, conform, key and append."""
    job = LOAD_JOBS[job] if isinstance(job, str) else job
    run_id = run_id or new_run_id()
    frames, rows_read = read_sources(spark, source, job.sources)
    rows = job.transform(*frames)
    start_after = next_key(spark, warehouse, job.target)
    staging_root = work_path(spark, "staging")
    try:
        keyed, _ = _keyed_rows(
            spark, rows, job.target, start_after, f"{staging_root}/{job.target}", job.copies_possible
        )
        loaded = warehouse.append(keyed, job.target, {"load_run": run_id, "load_batch": 0})
    finally:
        remove_own_folder(spark, staging_root)
    record_load(spark, warehouse, job.target, run_id, None, loaded, start_after + loaded)
    return LoadReport(job.name, job.target, rows_read, loaded, run_id)


def booking_chunks(start: int, stop: int, step: int) -> list[tuple[int, int]]:
    """Half-open id ranges ``[s, s + step)`` for ``s`` in ``range(start, stop, step)``.

    The last range is not clipped to ``stop``.
    """
    if step <= 0:
        raise ValueError("step must be positive")
    return [(s, s + step) for s in range(start, stop, step)]


LEDGER_SCHEMA = (
    "target string, load_run string, chunk_start bigint, chunk_end bigint, rows_loaded bigint, "
    "max_key bigint, finished_at timestamp_ntz"
)


def _ledger(spark: SparkSession, warehouse) -> DataFrame:
    """The ledger by its declaration: another load may just be creating its first file."""
    return warehouse.load_as(spark, LEDGER_TABLE, LEDGER_SCHEMA)


def finished_chunks(spark: SparkSession, warehouse, target: str, run_id: str) -> dict[int, ChunkReport]:
    """Chunks of ``run_id`` recorded as finished in the ledger (one small row each)."""
    if not warehouse.exists(spark, LEDGER_TABLE):
        return {}
    rows = (
        _ledger(spark, warehouse)
        .where((F.col("target") == target) & (F.col("load_run") == run_id) & F.col("chunk_start").isNotNull())
        .select("chunk_start", "chunk_end", "rows_loaded")
        .collect()
    )
    return {r["chunk_start"]: ChunkReport(r["chunk_start"], r["chunk_end"], r["rows_loaded"]) for r in rows}


def record_load(
    spark: SparkSession, warehouse, target: str, run_id: str, chunk: ChunkReport | None, rows: int, max_key: int
) -> None:
    """Append one finished load (or chunk) to the ledger, with the largest key it leaves."""
    record_loads(spark, warehouse, target, run_id, [(chunk, rows, max_key)])


def record_loads(
    spark: SparkSession, warehouse, target: str, run_id: str, finished: list[tuple[ChunkReport | None, int, int]]
) -> None:
    """Append finished loads or chunks to the ledger in one write: each with its rows and the largest key it leaves.

    Appends are serialised: concurrent loads share the ledger folder, and two
    jobs appending to one folder at once would share the committer's temporary
    folder.
    """
    entries = spark.createDataFrame(
        [(
            target, run_id, chunk.chunk_start if chunk else None, chunk.chunk_end if chunk else None,
            rows, max_key, _dt.datetime.now(),
        ) for chunk, rows, max_key in finished],
        LEDGER_SCHEMA,
    )
    with _LEDGER_LOCK:
        warehouse.append(entries.coalesce(1), LEDGER_TABLE)


def next_key(spark: SparkSession, warehouse, target: str) -> int:
    """The largest key in ``target``: the ledger's figure, checked above it in the table.

    The ledger gives the largest key of earlier loads; the table is then read
    only for keys above it (row-group statistics skip older files), which also
    finds keys written by a load that stopped before recording itself.
    """
    floor = 0
    if warehouse.exists(spark, LEDGER_TABLE):
        value = (
            _ledger(spark, warehouse).where(F.col("target") == target).agg(F.max("max_key")).first()[0]
        )
        floor = int(value or 0)
    return warehouse.max_key(spark, target, WAREHOUSE_TABLES[target].key, above=floor)


CHUNKING_SCHEMA = "target string, load_run string, start bigint, stop bigint, step bigint"


def record_chunking(spark: SparkSession, warehouse, target: str, run_id: str, start: int, stop: int, step: int) -> None:
    """Note how a chunked load cuts its id range, before it writes anything."""
    with _LEDGER_LOCK:
        warehouse.append(spark.createDataFrame([(target, run_id, start, stop, step)], CHUNKING_SCHEMA), CHUNKING_TABLE)


def recorded_chunking(spark: SparkSession, warehouse, target: str, run_id: str) -> tuple[int, int, int]:
    """``(start, stop, step)`` of a chunked load; fails for a run that never began."""
    found = []
    if warehouse.exists(spark, CHUNKING_TABLE):
        runs = warehouse.load_as(spark, CHUNKING_TABLE, CHUNKING_SCHEMA)
        found = runs.where((F.col("target") == target) & (F.col("load_run") == run_id)).select("start", "stop", "step").take(1)
    if not found:
        raise ValueError(f"no load {run_id} of {target} has begun in this warehouse")
    return tuple(found[0])


def load_fact_booking_chunked(
    spark: SparkSession,
    source,
    warehouse,
    start: int | None = None,
    stop: int | None = None,
    step: int | None = None,
    run_id: str | None = None,
    resume: bool = False,
    writers: int = 1,
) -> LoadReport:
    """Load bookings chunk by chunk, one write per chunk, recording each finished chunk.

    The bookings of all chunks still to load are read and numbered in one pass
    (keys ascend with booking_id, so numbering them together gives each chunk
    the keys it would get alone); the numbered rows are staged clustered by
    chunk, and each chunk's write reads only its own files.
    The source table is scanned once however many chunks there are. ``writers``
    chunks are written at a time; with one, a stopped load leaves nothing of the
    chunks after the unfinished one.

    With ``resume=True`` and the ``run_id`` of a stopped run, chunks that run
    finished are skipped and the others are written again, replacing whatever
    part of them the stopped run left; after that the target holds each booking
    of the chunks exactly once. The chunks are those of the stopped run; other
    values of ``start``, ``stop`` or ``step`` are refused. Without ``resume``, a new
    run appends again, by default the ids from 55,000,000 below 55,099,798.
    """
    if resume and not run_id:
        raise ValueError("resuming needs the run_id of the stopped load")
    run_id = run_id or new_run_id()
    asked = (start, stop, step)
    if resume:
        start, stop, step = recorded_chunking(spark, warehouse, "fact_booking", run_id)
        if any(a not in (None, b) for a, b in zip(asked, (start, stop, step))):
            raise ValueError(f"load {run_id} has start {start}, stop {stop} and step {step}; it can't go on with others")
    else:
        defaults = (BOOKING_CHUNK_START, BOOKING_CHUNK_STOP, BOOKING_CHUNK_STEP)
        start, stop, step = (d if a is None else a for a, d in zip(asked, defaults))
    (booking,), rows_read = read_sources(spark, source, ("booking",))
    chunks = booking_chunks(start, stop, step)
    if not resume:
        record_chunking(spark, warehouse, "fact_booking", run_id, start, stop, step)
    done = finished_chunks(spark, warehouse, "fact_booking", run_id) if resume else {}
    todo = [(lo, hi) for lo, hi in chunks if lo not in done]
    reports: dict[int, ChunkReport] = dict(done)
    staging_root = work_path(spark, "staging")
    try:
        if todo:
            first_key = next_key(spark, warehouse, "fact_booking")
            keyed, counts = _keyed_chunks(spark, booking, todo, start, step, first_key, f"{staging_root}/fact_booking")
            batch = {"load_run": run_id, "resumed": resume}
            reports |= _write_chunks(spark, warehouse, keyed, counts, todo, first_key, run_id, batch, writers)
    finally:
        remove_own_folder(spark, staging_root)
    ordered = [reports[lo] for lo, _ in chunks]
    return LoadReport(BOOKING_JOB, "fact_booking", rows_read, sum(c.rows_loaded for c in ordered), run_id, ordered)


def chunk_writers(spark: SparkSession) -> int:
    """How many chunks to write at a time: a chunk keeps about one core busy."""
    return max(1, min(32, spark.sparkContext.defaultParallelism))


def _write_chunks(
    spark: SparkSession, warehouse, keyed: DataFrame, counts: dict[int, int], chunks, first_key: int, run_id: str, batch: dict, writers: int
) -> dict[int, ChunkReport]:
    """Write each chunk on its own, ``writers`` at a time, and record the finished ones.

    After a failure no further chunk is begun; those under way are finished and recorded.
    """
    last_key, last_keys = first_key, {}
    for lo, _ in chunks:
        last_key += counts.get(lo, 0)
        last_keys[lo] = last_key

    def write(lo: int, hi: int) -> ChunkReport:
        if not counts.get(lo):
            return ChunkReport(lo, hi, 0)
        rows = declared_select(keyed.where(F.col(_CHUNK) == lo), "fact_booking")
        return ChunkReport(lo, hi, warehouse.replace_batch(rows, "fact_booking", {**batch, "load_batch": lo}))

    reports: dict[int, ChunkReport] = {}
    failure, ahead = None, iter(chunks)
    with ThreadPoolExecutor(max_workers=writers) as pool:
        running = {pool.submit(write, *chunk) for chunk in islice(ahead, writers)}
        while running:
            finished, running = wait(running, return_when=FIRST_COMPLETED)
            failure = failure or next((f.exception() for f in finished if f.exception()), None)
            written = [f.result() for f in finished if not f.exception()]
            if failure is None:
                running |= {pool.submit(write, *chunk) for chunk in islice(ahead, len(finished))}
            if written:
                record_loads(spark, warehouse, "fact_booking", run_id, [(c, c.rows_loaded, last_keys[c.chunk_start]) for c in written])
            for chunk in written:
                reports[chunk.chunk_start] = chunk
                _LOG.info("fact_booking: %d rows of booking_id %d to %d", chunk.rows_loaded, chunk.chunk_start, chunk.chunk_end)
    if failure is not None:
        raise failure
    return reports


def load_new_bookings(
    spark: SparkSession, source, warehouse, step: int = BOOKING_CHUNK_STEP, run_id: str | None = None
) -> LoadReport:
    """Append every booking that ``fact_booking`` lacks, whatever its id, in consecutive id ranges.

    Rows already there stay as they are; new ones take the next keys in id order.
    A stopped run is continued by running again, and a run with nothing new adds
    nothing. Several ranges are written at a time. The report names each range
    written and its rows.
    """
    # Batches are named anew in every call, so none replaces rows of an earlier one.
    batch_run = new_run_id()
    run_id = run_id or batch_run
    (booking,), rows_read = read_sources(spark, source, ("booking",))
    missing = booking
    if warehouse.exists(spark, "fact_booking"):
        missing = booking.join(warehouse.read(spark, "fact_booking").select("booking_id"), "booking_id", "left_anti")
    first_key = next_key(spark, warehouse, "fact_booking")
    chunk_start = F.floor(F.col("booking_id") / F.lit(step)).cast("bigint") * F.lit(step)
    staging_root = work_path(spark, "staging")
    try:
        keyed, counts = _keyed_bookings(spark, missing, chunk_start, first_key, f"{staging_root}/fact_booking")
        ranges = [(lo, lo + step) for lo in sorted(counts)]
        reports = _write_chunks(
            spark, warehouse, keyed, counts, ranges, first_key, run_id, {"load_run": batch_run}, chunk_writers(spark)
        )
    finally:
        remove_own_folder(spark, staging_root)
    ordered = [reports[lo] for lo, _ in ranges]
    return LoadReport("load_new_bookings", "fact_booking", rows_read, sum(c.rows_loaded for c in ordered), run_id, ordered)


def whole_booking_range(spark: SparkSession, source) -> tuple[int, int]:
    """(smallest id, largest id + 1) of the source's bookings; an empty range without any."""
    low, high = source.read(spark, "booking").agg(F.min("booking_id"), F.max("booking_id")).first()
    return (0, 0) if low is None else (int(low), int(high) + 1)


def _keyed_chunks(
    spark: SparkSession, booking: DataFrame, todo, start: int, step: int, first_key: int, staging: str
) -> tuple[DataFrame, dict[int, int]]:
    """Bookings of the ``todo`` chunks with keys after ``first_key``, and rows per chunk."""
    lo, hi = min(c[0] for c in todo), max(c[1] for c in todo)
    chunk_start = F.lit(start) + F.floor((F.col("booking_id") - F.lit(start)) / F.lit(step)).cast("bigint") * F.lit(step)
    rows = T.booking_range(booking, lo, hi).where(chunk_start.isin([c[0] for c in todo]))
    return _keyed_bookings(spark, rows, chunk_start, first_key, staging)


def _keyed_bookings(spark: SparkSession, rows: DataFrame, chunk_start, first_key: int, staging: str) -> tuple[DataFrame, dict[int, int]]:
    """Bookings with keys after ``first_key`` and the start of their chunk, staged by chunk; and rows per chunk."""
    spec = WAREHOUSE_TABLES["fact_booking"]
    conformed = conform_schema(rows, spec.value_columns).withColumn(_CHUNK, chunk_start)
    return ranked_rows(conformed, spec.key, spec.order_by, staging, first_key, folders=_CHUNK)


def run_named_load(spark: SparkSession, name: str, source, warehouse, **kwargs) -> LoadReport:
    """Run a load by name (any of ``BUILD_ORDER``)."""
    if name == BOOKING_JOB:
        return load_fact_booking_chunked(spark, source, warehouse, **kwargs)
    return run_load(spark, name, source, warehouse, **kwargs)


DIMENSION_LOADS = BUILD_ORDER[:5]
FACT_LOADS = BUILD_ORDER[5:]


def run_loads(
    spark: SparkSession, names, source, warehouse, parallel: bool = True, bookings: dict | None = None
) -> dict[str, LoadReport]:
    """Run independent loads (different targets); concurrently when ``parallel``.

    Each load is a handful of Spark jobs; submitted from separate threads they
    share the cluster instead of waiting for one another.
    """
    names = list(names)
    options = {BOOKING_JOB: {"writers": chunk_writers(spark) if parallel else 1, **(bookings or {})}}
    if not parallel or len(names) < 2:
        return {name: run_named_load(spark, name, source, warehouse, **options.get(name, {})) for name in names}
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(run_named_load, spark, name, source, warehouse, **options.get(name, {})) for name in names}
        return {name: future.result() for name, future in futures.items()}


def build_warehouse(
    spark: SparkSession, source, warehouse, jobs=BUILD_ORDER, parallel: bool = True, bookings: dict | None = None
) -> list[LoadReport]:
    """Run the warehouse loads: all dimensions first, then the facts.

    ``bookings`` holds ``start``, ``stop`` and ``step`` of the booking chunks, and ``run_id`` if their run should have that.
    Unless ``parallel`` is off, several chunks are written at a time.

    Loads within each group are independent and run concurrently.
    """
    reports: dict[str, LoadReport] = {}
    for group in (DIMENSION_LOADS, FACT_LOADS):
        reports.update(run_loads(spark, [name for name in group if name in jobs], source, warehouse, parallel, bookings))
    return [reports[name] for name in BUILD_ORDER if name in reports]


def chunk_report_frame(spark: SparkSession, report: LoadReport) -> DataFrame:
    """The chunks of a chunked load: range and rows loaded, one row per chunk."""
    return spark.createDataFrame(
        [(c.chunk_start, c.chunk_end, c.rows_loaded) for c in report.chunks],
        "chunk_start bigint, chunk_end bigint, rows_loaded bigint",
    )


def load_summary_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    """Rows loaded per target table, one row per load."""
    return spark.createDataFrame(
        [(r.target, r.rows_loaded) for r in reports], "table_name string, rows_loaded bigint"
    )


def row_count_audit_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    """Rows read per source table and rows written per target, one row per load and table."""
    rows = []
    for r in reports:
        rows.extend((r.job, table, "read", n) for table, n in r.rows_read.items())
        rows.append((r.job, r.target, "loaded", r.rows_loaded))
    return spark.createDataFrame(rows, "job string, table_name string, stage string, row_count bigint")


def stage_airline(spark: SparkSession, source, staging) -> int:
    """Copy airline rows under staging names into the staging table ``dim_airline``.

    ``staging`` is a target beside the source tables, not the warehouse; no key
    is added and nothing is deduplicated. Returns rows written.
    """
    require_columns(spark, source, ("airline",))
    rows = T.rename_airline_columns(source.read(spark, "airline"))
    return staging.append(rows.select("airline_id", "iata_code", "airline_name", "base_airport"), "dim_airline")
