WITH flown AS (SELECT departure, arrival FROM flight WHERE arrival > departure),
moments AS (
    -- The number in the air only grows at a take-off, or is what midnight finds.
    SELECT DISTINCT unnest(generate_series(date_trunc('day', departure), date_trunc('day', arrival - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS moment FROM flown
    UNION SELECT departure FROM flown
),
counted AS (
    SELECT m.moment, count(f.departure) AS n
    FROM moments m LEFT JOIN flown f ON f.departure <= m.moment AND f.arrival > m.moment GROUP BY m.moment
)
SELECT CAST(moment AS DATE) AS day, n AS peak_flights, moment AS peak_at FROM counted WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
