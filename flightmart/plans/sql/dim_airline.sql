WITH dim_airline_rows AS (
  SELECT al.airline_id, al.iata, al.airlinename, al.base_airport AS base_airport_id,
         ap.name AS base_airport_name, g.country, g.latitude, g.longitude, g.city
  FROM airline al
  LEFT JOIN airport ap ON al.base_airport = ap.airport_id
  LEFT JOIN airport_geo g ON ap.airport_id = g.airport_id
)
SELECT * FROM dim_airline_rows
