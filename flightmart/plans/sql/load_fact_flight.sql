WITH fact_flight_rows AS (
  SELECT f.flight_id, f.flightno, f."from" AS from_airport_id, f."to" AS to_airport_id,
         f.departure, f.arrival, f.airline_id, f.airplane_id,
         s.departure AS schedule_departure, s.arrival AS schedule_arrival,
         s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday
  FROM flight f LEFT JOIN flightschedule s ON f.flightno = s.flightno
),
fact_flight_keyed AS (
  SELECT row_number() OVER (ORDER BY flight_id NULLS FIRST, flightno NULLS FIRST, from_airport_id NULLS FIRST, to_airport_id NULLS FIRST, departure NULLS FIRST, arrival NULLS FIRST, airline_id NULLS FIRST, airplane_id NULLS FIRST, schedule_departure NULLS FIRST, schedule_arrival NULLS FIRST, monday NULLS FIRST, tuesday NULLS FIRST, wednesday NULLS FIRST, thursday NULLS FIRST, friday NULLS FIRST, saturday NULLS FIRST, sunday NULLS FIRST) AS flight_key, flightno, from_airport_id, to_airport_id, departure, arrival, airline_id, airplane_id, schedule_departure, schedule_arrival, monday, tuesday, wednesday, thursday, friday, saturday, sunday, flight_id
  FROM fact_flight_rows
)
SELECT flight_key, flightno, from_airport_id, to_airport_id, departure, arrival, airline_id, airplane_id, schedule_departure, schedule_arrival, monday, tuesday, wednesday, thursday, friday, saturday, sunday, flight_id FROM fact_flight_keyed
