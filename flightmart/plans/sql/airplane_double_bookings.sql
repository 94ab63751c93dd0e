SELECT a.airplane_id, a.flight_id, b.flight_id AS other_flight_id,
       (epoch_us(least(a.arrival, b.arrival)) - epoch_us(greatest(a.departure, b.departure))) / 60e6 AS overlap_minutes
FROM flight a JOIN flight b ON b.airplane_id = a.airplane_id AND a.flight_id < b.flight_id
WHERE a.departure < b.arrival AND b.departure < a.arrival AND a.arrival > a.departure AND b.arrival > b.departure
