SELECT airport_id, iata, icao, name AS airport_name FROM airport
