WITH fact_flight_rows AS (
  SELECT f.flight_id, f.flightno, f."from" AS from_airport_id, f."to" AS to_airport_id,
         f.departure, f.arrival, f.airline_id, f.airplane_id,
         s.departure AS schedule_departure, s.arrival AS schedule_arrival,
         s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday
  FROM flight f LEFT JOIN flightschedule s ON f.flightno = s.flightno
),
dim_airport_rows AS (
  SELECT a.airport_id, a.iata, a.icao, a.name AS airport_name, g.country, g.latitude, g.longitude, g.city
  FROM airport a LEFT JOIN airport_geo g ON a.airport_id = g.airport_id
),
dim_airline_rows AS (
  SELECT al.airline_id, al.iata, al.airlinename, al.base_airport AS base_airport_id,
         ap.name AS base_airport_name, g.country, g.latitude, g.longitude, g.city
  FROM airline al
  LEFT JOIN airport ap ON al.base_airport = ap.airport_id
  LEFT JOIN airport_geo g ON ap.airport_id = g.airport_id
),
dim_airplane_rows AS (
  SELECT p.capacity, p.type_id, t.identifier AS type_identifier, t.description AS type_description,
         p.airline_id, p.airplane_id
  FROM airplane p LEFT JOIN airplane_type t ON p.type_id = t.type_id
),
dim_passenger_rows AS (
  SELECT p.passenger_id, p.passportno, p.firstname, p.lastname, d.street AS address, d.city,
         d.sex AS gender, d.birthdate, d.zip
  FROM passenger p LEFT JOIN passengerdetails d ON p.passenger_id = d.passenger_id
),
loaded(table_name, rows_loaded) AS (
  SELECT 'dim_airline', (SELECT count(*) FROM dim_airline_rows) UNION ALL
  SELECT 'dim_airport', (SELECT count(*) FROM dim_airport_rows) UNION ALL
  SELECT 'dim_airplane', (SELECT count(*) FROM dim_airplane_rows) UNION ALL
  SELECT 'dim_passenger', (SELECT count(*) FROM dim_passenger_rows) UNION ALL
  SELECT 'dim_employee', (SELECT count(*) FROM employee) UNION ALL
  SELECT 'fact_flight_log', (SELECT count(*) FROM flight_log) UNION ALL
  SELECT 'fact_flight', (SELECT count(*) FROM fact_flight_rows) UNION ALL
  SELECT 'fact_booking', (SELECT count(*) FROM booking WHERE booking_id >= 55000000 AND booking_id < 56000000)
)
SELECT table_name, CAST(rows_loaded AS BIGINT) AS rows_loaded FROM loaded
