WITH fact_flight_rows AS (
  SELECT f.flight_id, f.flightno, f."from" AS from_airport_id, f."to" AS to_airport_id,
         f.departure, f.arrival, f.airline_id, f.airplane_id,
         s.departure AS schedule_departure, s.arrival AS schedule_arrival,
         s.monday, s.tuesday, s.wednesday, s.thursday, s.friday, s.saturday, s.sunday
  FROM flight f LEFT JOIN flightschedule s ON f.flightno = s.flightno
),
dim_airline_rows AS (
  SELECT al.airline_id, al.iata, al.airlinename, al.base_airport AS base_airport_id,
         ap.name AS base_airport_name, g.country, g.latitude, g.longitude, g.city
  FROM airline al
  LEFT JOIN airport ap ON al.base_airport = ap.airport_id
  LEFT JOIN airport_geo g ON ap.airport_id = g.airport_id
),
dim_airline_keyed AS (
  SELECT row_number() OVER (ORDER BY airline_id NULLS FIRST, iata NULLS FIRST, airlinename NULLS FIRST, base_airport_id NULLS FIRST, base_airport_name NULLS FIRST, country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, city NULLS FIRST) AS airline_key, iata, airlinename, base_airport_id, base_airport_name, country, airline_id, latitude, longitude, city
  FROM dim_airline_rows
)
SELECT ff.flight_id, ff.flightno, ff.airline_id, d.airline_key, d.iata, d.airlinename, d.base_airport_id, d.base_airport_name, d.country, d.latitude, d.longitude, d.city
FROM fact_flight_rows ff LEFT JOIN dim_airline_keyed d ON ff.airline_id = d.airline_key
