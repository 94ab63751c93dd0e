"""Command line: run warehouse loads, stream loads and the delay analysis.

Examples (with spark-submit or plain python)::

    python -m flightmart check-sources --source /data/ops
    python -m flightmart build --source /data/ops --warehouse /data/dwh
    python -m flightmart load load_fact_booking_chunked --source /data/ops --warehouse /data/dwh --step 5000000
    python -m flightmart resume-bookings --run-id 20261231T000000-abcd1234 --source /data/ops --warehouse /data/dwh
    python -m flightmart refresh --source /data/ops --warehouse /data/dwh
    python -m flightmart stream bookings --source-folder /landing/booking --warehouse /data/dwh --checkpoint /chk/booking
    python -m flightmart analyze --warehouse /data/dwh --output /data/reports/delays

The session is taken from the launcher; ``spark.checkpoint.dir`` must name
shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import json
import sys

from flightmart.plans import analysis, loads, refreshes
from flightmart.session import build_session, work_path
from flightmart.sources.tables import ParquetSource, source_schema_check
from flightmart.sources.warehouse import ParquetWarehouse
from flightmart.streaming import loads as streams


def _print_reports(reports) -> None:
    for r in reports:
        print(json.dumps({
            "job": r.job, "target": r.target, "run_id": r.run_id, "rows_read": r.rows_read,
            "rows_loaded": r.rows_loaded,
            "chunks": [[c.chunk_start, c.chunk_end, c.rows_loaded] for c in r.chunks],
        }))


def _booking_range(spark, source, args) -> dict:
    """The chunks of a booking load: all ids unless the arguments say otherwise.

    The run's id is printed before the load begins, as resuming it takes that.
    """
    first, after_last = loads.whole_booking_range(spark, source)
    run_id = loads.new_run_id()
    print(f"bookings load as run {run_id}", flush=True)
    return {
        "start": first if args.start is None else args.start,
        "stop": after_last if args.stop is None else args.stop,
        "step": args.step,
        "run_id": run_id,
    }


def _add_booking_options(command: argparse.ArgumentParser, step: int | None) -> None:
    command.add_argument("--start", type=int, default=None, help="first booking id (default: the smallest)")
    command.add_argument("--stop", type=int, default=None, help="booking id to stop at (default: after the largest)")
    command.add_argument("--step", type=int, default=step, help="booking ids per chunk")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightmart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    check = sub.add_parser("check-sources", help="list required columns missing from each source table")
    check.add_argument("--source", required=True)

    build = sub.add_parser("build", help="run all eight warehouse loads, dimensions first")
    build.add_argument("--source", required=True)
    build.add_argument("--warehouse", required=True)
    _add_booking_options(build, loads.BOOKING_CHUNK_STEP)

    one = sub.add_parser("load", help="run one warehouse load")
    one.add_argument("job", choices=loads.BUILD_ORDER)
    one.add_argument("--source", required=True)
    one.add_argument("--warehouse", required=True)
    _add_booking_options(one, loads.BOOKING_CHUNK_STEP)

    resume = sub.add_parser("resume-bookings", help="finish a stopped chunked booking load")
    resume.add_argument("--run-id", required=True)
    resume.add_argument("--source", required=True)
    resume.add_argument("--warehouse", required=True)
    _add_booking_options(resume, None)

    refresh = sub.add_parser("refresh", help="bring all warehouse tables up to date with their sources")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--warehouse", required=True)

    stream = sub.add_parser("stream", help="load arriving files into the warehouse, restartably")
    stream.add_argument("table", choices=("bookings", "flight-log"))
    stream.add_argument("--source-folder", required=True)
    stream.add_argument("--file-glob", default=None)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--processing-time", default=None, help="run continuously with this trigger interval")

    analyze = sub.add_parser("analyze", help="run the delay analysis and write its report")
    analyze.add_argument("--warehouse", required=True)
    analyze.add_argument("--output", required=True, help="new folder for the report (Parquet); must not exist")
    analyze.add_argument("--staging", default=None, help="folder for staged features and splits (default: under spark.checkpoint.dir)")

    args = parser.parse_args(argv)
    spark = build_session(f"flightmart-{args.command}")

    if args.command == "check-sources":
        rows = source_schema_check(spark, ParquetSource(args.source)).collect()
        for r in rows:
            print(f"{r['table_name']}: {', '.join(r['missing_columns']) or 'ok'}")
        return 1 if any(r["missing_columns"] for r in rows) else 0
    if args.command == "build":
        source = ParquetSource(args.source)
        bookings = _booking_range(spark, source, args)
        _print_reports(loads.build_warehouse(spark, source, ParquetWarehouse(args.warehouse), bookings=bookings))
    elif args.command == "load":
        source = ParquetSource(args.source)
        extra = _booking_range(spark, source, args) if args.job == loads.BOOKING_JOB else {}
        _print_reports([loads.run_named_load(spark, args.job, source, ParquetWarehouse(args.warehouse), **extra)])
    elif args.command == "resume-bookings":
        report = loads.load_fact_booking_chunked(
            spark, ParquetSource(args.source), ParquetWarehouse(args.warehouse),
            args.start, args.stop, args.step, run_id=args.run_id, resume=True,
        )
        _print_reports([report])
    elif args.command == "refresh":
        for r in refreshes.refresh_warehouse(spark, ParquetSource(args.source), ParquetWarehouse(args.warehouse)):
            print(json.dumps(vars(r)))
    elif args.command == "stream":
        start = streams.booking_stream_load if args.table == "bookings" else streams.flight_log_stream_load
        query = start(
            spark, args.source_folder, ParquetWarehouse(args.warehouse), args.checkpoint,
            file_glob=args.file_glob, max_files_per_trigger=args.max_files_per_trigger,
            processing_time=args.processing_time,
        )
        query.awaitTermination()
    elif args.command == "analyze":
        staging = args.staging or work_path(spark, "analysis")
        result = analysis.run_delay_analysis(spark, ParquetWarehouse(args.warehouse), staging)
        analysis.analysis_report(result).write.mode("errorifexists").parquet(args.output)
        print(json.dumps(result.evaluation.summary.first().asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
