"""Source schema checks and JSON message payloads."""

from __future__ import annotations

import json

from flightmart.sources import messages as S
from flightmart.sources.tables import ParquetSource, source_schema_check


def test_schema_check_ignores_case_and_lists_missing_columns_sorted(spark, scratch):
    folder = f"{scratch}/source"
    spark.createDataFrame([(1, "A")], "AIRLINE_ID bigint, IATA string").write.parquet(f"{folder}/airline.parquet")
    rows = {r["table_name"]: r["missing_columns"] for r in source_schema_check(spark, ParquetSource(folder), ["airline"]).collect()}
    assert rows == {"airline": ["airlinename", "base_airport"]}


def test_messages_keep_null_fields_and_unicode(spark, scratch):
    # Made-up airline rows.
    airline = spark.createDataFrame(
        [(1, "XA", " Ñandú  Air\t", None), (2, None, "Plain", 7)],
        "airline_id bigint, iata string, airlinename string, base_airport bigint",
    )
    messages = S.json_messages(airline, S.AIRLINE_TOPIC)
    parsed = sorted(((r["topic"], json.loads(r["value"])) for r in messages.collect()), key=lambda m: m[1]["airline_id"])
    assert parsed[0] == ("airline-dimension", {"airline_id": 1, "iata": "XA", "airlinename": " Ñandú  Air\t", "base_airport": None})
    assert parsed[1][1] == {"airline_id": 2, "iata": None, "airlinename": "Plain", "base_airport": 7}

    folder = f"{scratch}/messages"
    S.publish_text(messages, folder)
    back = sorted(
        ((r["topic"], json.loads(r["value"])) for r in S.read_published_text(spark, folder).collect()),
        key=lambda m: m[1]["airline_id"],
    )
    assert back == parsed
