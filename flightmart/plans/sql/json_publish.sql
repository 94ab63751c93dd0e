SELECT 'airline-dimension' AS topic,
       CAST(json_object('airline_id', airline_id, 'iata', iata, 'airlinename', airlinename, 'base_airport', base_airport) AS VARCHAR) AS value
FROM airline
