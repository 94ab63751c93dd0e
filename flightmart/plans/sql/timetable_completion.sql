WITH numbered AS (SELECT *, row_number() OVER () AS n FROM flight),
candidates AS (
    SELECT f.n, f.flightno, f.departure AS left_at,
           date_trunc('day', f.departure) + to_days(d.day::INT) + CAST(s.departure AS TIME)::VARCHAR::INTERVAL AS leaves
    FROM numbered f JOIN flightschedule s ON s.flightno = f.flightno, (VALUES (-1), (0), (1)) d(day)
    WHERE f.departure IS NOT NULL AND s.departure IS NOT NULL
),
flown AS (
    SELECT DISTINCT flightno, leaves FROM (
        SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY n ORDER BY abs(epoch_us(left_at) - epoch_us(leaves)), leaves) = 1
    )
),
days AS (SELECT unnest(generate_series(min(leaves)::DATE::TIMESTAMP, max(leaves)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM flown),
planned AS (
    SELECT DISTINCT flightno, day + CAST(departure AS TIME)::VARCHAR::INTERVAL AS leaves
    FROM flightschedule, days
    WHERE departure IS NOT NULL
      AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)]
)
SELECT coalesce(p.flightno, f.flightno) AS flightno, date_trunc('month', coalesce(p.leaves, f.leaves))::DATE AS month,
       count(p.leaves) AS planned, count(CASE WHEN f.leaves IS NOT NULL THEN p.leaves END) AS operated,
       count(CASE WHEN f.leaves IS NULL THEN p.leaves END) AS cancelled, count(CASE WHEN p.leaves IS NULL THEN f.leaves END) AS off_plan
FROM planned p FULL JOIN flown f ON p.flightno IS NOT DISTINCT FROM f.flightno AND p.leaves = f.leaves
GROUP BY ALL
