SELECT a.airport_id, trim(a.name, ' ') AS airport_name, trim(g.city, ' ') AS city, trim(g.country, ' ') AS country,
       trim(a.iata, ' ') AS IATA, trim(a.icao, ' ') AS ICAO,
       CAST(g.latitude AS DECIMAL(9, 6)) AS latitude, CAST(g.longitude AS DECIMAL(9, 6)) AS longitude
FROM airport a LEFT JOIN airport_geo g ON a.airport_id = g.airport_id
