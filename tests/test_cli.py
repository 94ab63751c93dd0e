"""The command line, run in-process against the smallest tables."""

from __future__ import annotations

import json
import re

import pytest

from flightmart.__main__ import main
from tests.test_keys_and_loads import stop_in_chunk
from tests.test_whole_loads import BOOKING


def test_check_build_and_analyze(spark, sf001, scratch, capsys):
    assert main(["check-sources", "--source", sf001]) == 0
    assert "booking: ok" in capsys.readouterr().out

    assert main(["build", "--source", sf001, "--warehouse", f"{scratch}/dwh"]) == 0
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [r["target"] for r in reports] == [
        "dim_airline", "dim_airport", "dim_airplane", "dim_passenger", "dim_employee",
        "fact_flight_log", "fact_flight", "fact_booking",
    ]

    assert main(["analyze", "--warehouse", f"{scratch}/dwh", "--output", f"{scratch}/report"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["test_rows"] > 0 and 0 <= summary["accuracy"] <= 1
    sections = {r[0] for r in spark.read.parquet(f"{scratch}/report").select("section").distinct().collect()}
    assert {"top_delayed_routes", "delay_histogram", "model", "confusion_matrix"} <= sections

    with pytest.raises(Exception):
        main(["analyze", "--warehouse", f"{scratch}/dwh", "--output", f"{scratch}/report"])


def test_load_resume_and_stream_commands(spark, sf001, scratch, capsys):
    assert main(["load", "load_dim_employee", "--source", sf001, "--warehouse", f"{scratch}/dwh"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["target"] == "dim_employee" and report["rows_loaded"] == report["rows_read"]["employee"]

    args = ["--source", sf001, "--warehouse", f"{scratch}/dwh", "--start", "54000000", "--stop", "58000000", "--step", "1000000"]
    assert main(["load", "load_fact_booking_chunked", *args]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert len(first["chunks"]) == 4
    assert main(["resume-bookings", "--run-id", first["run_id"], *args]) == 0
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert again["chunks"] == first["chunks"]
    booking_rows = spark.read.parquet(f"{sf001}/booking.parquet").count()
    assert spark.read.parquet(f"{scratch}/dwh/fact_booking").count() == booking_rows == first["rows_loaded"]

    stream_args = [
        "stream", "flight-log", "--source-folder", sf001, "--file-glob", "flight_log.parquet",
        "--warehouse", f"{scratch}/stream_dwh", "--checkpoint", f"{scratch}/chk",
    ]
    assert main(stream_args) == 0
    assert spark.read.parquet(f"{scratch}/stream_dwh/fact_flight_log").count() == spark.read.parquet(
        f"{sf001}/flight_log.parquet"
    ).count()


def test_a_stopped_build_is_resumed_by_the_id_it_printed(spark, sf001, scratch, capsys, monkeypatch):
    folders = ["--source", sf001, "--warehouse", f"{scratch}/dwh"]
    first = spark.read.parquet(f"{sf001}/booking.parquet").agg({"booking_id": "min"}).first()[0]
    stop_in_chunk(monkeypatch, first + 2_000)
    with pytest.raises(RuntimeError, match="stopped"):
        main(["build", *folders, "--step", "2000"])
    run_id = re.search(r"as run (\S+)", capsys.readouterr().out)[1]
    assert main(["resume-bookings", "--run-id", run_id, *folders]) == 0
    loaded, source = (spark.read.parquet(p).select("booking_id") for p in (f"{scratch}/dwh/fact_booking", f"{sf001}/booking.parquet"))
    assert sorted(loaded.collect()) == sorted(source.collect())


def test_load_takes_bookings_of_all_ids_by_default(spark, scratch, sf001):
    far = spark.createDataFrame([(i, 1, 1, "1A", None) for i in (3, 910_000_000)], BOOKING)
    far.write.parquet(f"{scratch}/source/booking.parquet")
    main(["load", "load_fact_booking_chunked", "--source", f"{scratch}/source", "--warehouse", f"{scratch}/wh", "--step", "500000000"])
    assert spark.read.parquet(f"{scratch}/wh/fact_booking").count() == 2
