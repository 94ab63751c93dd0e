WITH sums AS (
    SELECT CASE WHEN grouping(f.airline_id) = 1 THEN 'total' WHEN grouping(date_trunc('month', f.departure)) = 1 THEN 'airline' ELSE 'month' END AS level,
           f.airline_id, date_trunc('month', f.departure)::DATE AS month, count(*) AS bookings, coalesce(sum(b.price), 0) AS revenue
    FROM booking b LEFT JOIN flight f USING (flight_id)
    GROUP BY ROLLUP (f.airline_id, date_trunc('month', f.departure))
)
SELECT level, s.airline_id, month, a.airlinename, bookings, revenue
FROM sums s LEFT JOIN airline a ON a.airline_id = s.airline_id
