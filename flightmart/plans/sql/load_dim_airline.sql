WITH dim_airline_rows AS (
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
SELECT airline_key, iata, airlinename, base_airport_id, base_airport_name, country, airline_id, latitude, longitude, city FROM dim_airline_keyed
