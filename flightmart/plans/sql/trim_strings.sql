SELECT airport_id, trim(name, ' ') AS name, trim(iata, ' ') AS iata, trim(icao, ' ') AS icao FROM airport
