SELECT flight_id, (epoch_us(arrival) - epoch_us(departure)) / 60000000.0 AS duration_minutes FROM flight
