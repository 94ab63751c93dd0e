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
origin_rows AS (
  SELECT ff.*, o.iata AS from_iata, o.icao AS from_icao, o.airport_name AS from_airport_name,
         o.country AS from_country, o.latitude AS from_latitude, o.longitude AS from_longitude, o.city AS from_city
  FROM fact_flight_rows ff LEFT JOIN dim_airport_rows o ON ff.from_airport_id = o.airport_id
),
destination_rows AS (
  SELECT r.*, d.iata AS to_iata, d.icao AS to_icao, d.airport_name AS to_airport_name,
         d.country AS to_country, d.latitude AS to_latitude, d.longitude AS to_longitude, d.city AS to_city
  FROM origin_rows r LEFT JOIN dim_airport_rows d ON r.to_airport_id = d.airport_id
)
SELECT * FROM destination_rows
