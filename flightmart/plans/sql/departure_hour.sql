SELECT flight_id, CAST(hour(departure) AS INTEGER) AS departure_hour FROM flight
