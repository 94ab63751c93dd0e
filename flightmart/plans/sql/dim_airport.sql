WITH dim_airport_rows AS (
  SELECT a.airport_id, a.iata, a.icao, a.name AS airport_name, g.country, g.latitude, g.longitude, g.city
  FROM airport a LEFT JOIN airport_geo g ON a.airport_id = g.airport_id
)
SELECT * FROM dim_airport_rows
