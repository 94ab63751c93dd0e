SELECT flight_id, CAST(isodow(departure) - 1 AS INTEGER) AS weekday FROM flight
