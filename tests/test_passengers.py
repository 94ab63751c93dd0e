"""Double registrations and passengers per route, against plain searches."""

from __future__ import annotations

import datetime as dt
import random

from flightmart.operators import passengers


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def test_persons_equal_a_plain_search(spark):
    chance = random.Random(3)
    rows = []  # names and numbers are made up, with typing errors
    for i in range(400):
        word = lambda letters, longest: "".join(chance.choices(letters, k=chance.randint(0, longest)))
        rows.append((i, word("aé", 3), word("bc", 3), None if i % 40 == 0 else word("12", 4)))
    found = {r.passenger_id: r.person_id for r in passengers.duplicate_passengers(
        spark.createDataFrame(rows, "passenger_id bigint, firstname string, lastname string, passportno string").repartition(5)).collect()}
    person = {i: i for i, *_ in rows}
    names = {i: f"{first} {last}".strip() for i, first, last, _ in rows}
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[3] is not None and b[3] is not None
             and one_edit(a[3], b[3]) and one_edit(names[a[0]], names[b[0]])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if person[a] != person[b]:
                person[a] = person[b] = min(person[a], person[b])
                changed = True
    assert found == person and len(set(person.values())) > 10


def test_case_and_spaces_do_not_matter(spark):
    rows = [(5, " Ana ", "DE  LA Cruz", "P1234"), (3, "ana", "de la cruz", "p1234"), (9, "Ana", "de la Cru", "P123"), (1, "Ana", "de la Cruz", None), (2, "Eva", "de la Cruz", "P1234")]
    schema = "passenger_id bigint, firstname string, lastname string, passportno string"
    found = passengers.duplicate_passengers(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 2), (3, 3), (5, 3), (9, 3)]


def test_stored_months_answer_spans_and_take_new_bookings(spark, scratch):
    day = lambda year, month: dt.datetime(year, month, 15)
    flight = spark.createDataFrame(
        [(1, 7, 8, day(2025, 1)), (2, 7, 8, day(2025, 12)), (3, 7, 8, day(2026, 1)), (4, 8, 7, day(2026, 1)), (5, 7, 8, None)],
        "flight_id bigint, `from` bigint, `to` bigint, departure timestamp_ntz",
    )
    book = lambda *rows: spark.createDataFrame(rows, "passenger_id bigint, flight_id bigint")
    first = book((1, 1), (1, 1), (2, 1), (1, 2), (3, 2), (9, 5), (9, 99))
    answer = lambda span: {(r.from_airport_id, r.month.isoformat()[:7]): r.passengers
                           for r in passengers.distinct_passengers(passengers.stored_passengers(spark, scratch), span).collect()}
    passengers.add_passengers(spark, scratch, first, flight)
    assert answer(12) == {(7, "2025-01"): 2, (7, "2025-12"): 3}
    new = book((4, 3), (3, 3), (5, 4), (6, 2))
    for _ in range(2):  # adding bookings again changes nothing
        passengers.add_passengers(spark, scratch, new, flight)
        assert passengers.stored_passengers(spark, scratch).count() == 4
        assert answer(12) == {(7, "2025-01"): 2, (7, "2025-12"): 4, (7, "2026-01"): 4, (8, "2026-01"): 1}
        assert answer(13)[7, "2026-01"] == 5 and answer(1)[7, "2026-01"] == 2


def test_estimates_stay_near_exact_numbers(spark, sf01):
    from flightmart.plans import catalog
    from tests.compare import duckdb_views

    exact = duckdb_views(sf01).sql("""
        WITH b AS (SELECT DISTINCT f."from" a, f."to" z, date_trunc('month', f.departure) AS month, passenger_id
                   FROM booking JOIN flight f USING (flight_id) WHERE f.departure IS NOT NULL)
        SELECT m.a, m.z, m.month::DATE, count(DISTINCT b.passenger_id)
        FROM (SELECT DISTINCT a, z, month FROM b) m JOIN b ON b.a = m.a AND b.z = m.z AND b.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY ALL""").fetchall()
    found = {tuple(r)[:3]: r.passengers for r in catalog.distinct_passengers(spark, sf01).collect()}
    assert len(found) == len(exact)
    assert all(abs(found[a, z, month] - n) <= max(1, 0.05 * n) for a, z, month, n in exact)
