WITH fact_flight_rows AS (
  SELECT f.flight_id, f.flightno, f."from" AS from_airport_id, f."to" AS to_airport_id,
         f.departure, f.arrival, f.airline_id, f.airplane_id,
         s.departure AS schedule_departure, s.arrival AS schedule_arrival,
         s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday
  FROM flight f LEFT JOIN flightschedule s ON f.flightno = s.flightno
),
sched AS (SELECT flight_id, arrival, CAST(CAST(departure AS DATE) AS TIMESTAMP) + to_seconds(CAST(substr(schedule_arrival, 1, 2) AS BIGINT) * 3600 + CAST(substr(schedule_arrival, 4, 2) AS BIGINT) * 60 + CAST(substr(schedule_arrival, 7, 2) AS BIGINT)) AS schedule_arrival_full FROM fact_flight_rows)
SELECT flight_id, arrival, schedule_arrival_full, (epoch_us(arrival) - epoch_us(schedule_arrival_full)) / 60000000.0 AS delay_minutes
FROM sched
