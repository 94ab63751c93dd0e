SELECT airline_id, iata AS iata_code, airlinename AS airline_name, base_airport FROM airline
