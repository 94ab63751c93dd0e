WITH dim_airport_rows AS (
  SELECT a.airport_id, a.iata, a.icao, a.name AS airport_name, g.country, g.latitude, g.longitude, g.city
  FROM airport a LEFT JOIN airport_geo g ON a.airport_id = g.airport_id
),
dim_airport_keyed AS (
  SELECT row_number() OVER (ORDER BY airport_id NULLS FIRST, iata NULLS FIRST, icao NULLS FIRST, airport_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS airport_key, iata, icao, airport_name, city, country, latitude, longitude, airport_id
  FROM dim_airport_rows
)
SELECT airport_key, iata, icao, airport_name, city, country, latitude, longitude, airport_id FROM dim_airport_keyed
