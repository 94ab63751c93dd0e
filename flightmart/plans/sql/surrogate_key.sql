SELECT row_number() OVER (ORDER BY airport_id NULLS FIRST, iata NULLS FIRST, icao NULLS FIRST, name NULLS FIRST) AS airport_key,
       airport_id, iata, icao, name
FROM airport
