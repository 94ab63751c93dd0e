WITH per_flight AS (SELECT flight_id, count(*) AS bookings FROM booking GROUP BY flight_id)
SELECT f.flight_id, f.airplane_id, p.capacity, CAST(coalesce(b.bookings, 0) AS BIGINT) AS bookings,
       CASE WHEN p.capacity > 0 THEN coalesce(b.bookings, 0) / CAST(p.capacity AS DOUBLE) END AS load_factor
FROM flight f
LEFT JOIN per_flight b ON f.flight_id = b.flight_id
LEFT JOIN airplane p ON f.airplane_id = p.airplane_id
