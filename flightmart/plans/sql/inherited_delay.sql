WITH RECURSIVE numbered AS (SELECT *, row_number() OVER () AS n FROM flight),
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
),
flown AS (
    SELECT f.airplane_id, f.flight_id, f.arrival, m.sd, (epoch_us(f.departure) - epoch_us(m.sd)) / 60e6 AS late,
           row_number() OVER (PARTITION BY f.airplane_id ORDER BY m.sd, f.flight_id) AS k
    FROM numbered f JOIN matched m USING (n)
),
linked AS (
    SELECT f.*, p.flight_id AS previous_flight_id,
           CASE WHEN p.k IS NULL THEN 0
                WHEN p.arrival IS NOT NULL THEN greatest(0, least(f.late, (epoch_us(p.arrival) - epoch_us(f.sd)) / 60e6)) END AS inherited
    FROM flown f LEFT JOIN flown p ON p.airplane_id = f.airplane_id AND p.k = f.k - 1
),
traced AS (
    SELECT *, flight_id AS origin FROM linked WHERE k = 1
    UNION ALL
    SELECT l.*, CASE WHEN coalesce(l.inherited, 0) = 0 THEN l.flight_id ELSE t.origin END
    FROM traced t JOIN linked l ON l.airplane_id = t.airplane_id AND l.k = t.k + 1
)
SELECT flight_id, airplane_id, previous_flight_id, late AS departure_delay_minutes, inherited::DOUBLE AS inherited_minutes, origin AS origin_flight_id
FROM traced
