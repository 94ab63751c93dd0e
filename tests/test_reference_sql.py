"""Every catalog query with reference SQL returns what the SQL returns (DuckDB)."""

from __future__ import annotations

import pytest

from flightmart.plans import catalog
from tests.compare import SQL_DIR, assert_same_rows, duckdb_views, rows_of_spark, rows_of_sql

ORDERED = {
    "booking_sorted", "fact_booking", "delay_by_weekday", "delay_by_hour", "top_delayed_routes",
    "airline_delay_ranking", "delay_histogram", "delay_density",
}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = request.getfixturevalue("sf01" if request.param == "sf0.01" else "odd")
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables, name):
    folder, duck = tables
    df = getattr(catalog, name)(spark, folder)
    expected = rows_of_sql(duck, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(rows_of_spark(df), expected, ordered=name in ORDERED)
