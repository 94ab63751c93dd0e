WITH numbered AS (SELECT *, row_number() OVER () AS n FROM flight),
candidates AS (
    SELECT f.n, f.departure AS left_at,
           date_trunc('day', f.departure) + to_days(d.day::INT) + CAST(s.departure AS TIME)::VARCHAR::INTERVAL AS sd,
           date_trunc('day', f.departure) + to_days((d.day + CASE WHEN s.arrival < s.departure THEN 1 ELSE 0 END)::INT)
               + CAST(s.arrival AS TIME)::VARCHAR::INTERVAL AS sa
    FROM numbered f JOIN flightschedule s ON s.flightno = f.flightno, (VALUES (-1), (0), (1)) d(day)
    WHERE f.departure IS NOT NULL AND s.departure IS NOT NULL
),
matched AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY abs(epoch_us(left_at) - epoch_us(sd)), sd, sa NULLS LAST) = 1
)
SELECT f.flight_id, f.flightno, m.sd AS scheduled_departure, m.sa AS scheduled_arrival,
       (epoch_us(f.departure) - epoch_us(m.sd)) / 60e6 AS departure_delay_minutes,
       (epoch_us(f.arrival) - epoch_us(m.sa)) / 60e6 AS arrival_delay_minutes
FROM numbered f LEFT JOIN matched m USING (n)
