WITH fact_flight_rows AS (
  SELECT f.flight_id, f.flightno, f."from" AS from_airport_id, f."to" AS to_airport_id,
         f.departure, f.arrival, f.airline_id, f.airplane_id,
         s.departure AS schedule_departure, s.arrival AS schedule_arrival,
         s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday
  FROM flight f LEFT JOIN flightschedule s ON f.flightno = s.flightno
)
SELECT * FROM fact_flight_rows
