WITH candidates AS (
    SELECT f.*, date_trunc('day', f.departure) + to_days(d.day::INT) + CAST(s.departure AS TIME)::VARCHAR::INTERVAL AS sd,
           date_trunc('day', f.departure) + to_days((d.day + CASE WHEN s.arrival < s.departure THEN 1 ELSE 0 END)::INT)
               + CAST(s.arrival AS TIME)::VARCHAR::INTERVAL AS sa
    FROM flight f JOIN flightschedule s ON s.flightno = f.flightno, (VALUES (-1), (0), (1)) d(day)
    WHERE f.departure IS NOT NULL AND s.departure IS NOT NULL
),
matched AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY abs(epoch_us(departure) - epoch_us(sd)), sd, sa NULLS LAST) = 1
),
trips AS (
    SELECT b.passenger_id, m.*, lead(struct_pack(id := flight_id, sd := sd, origin := "from", left_at := departure))
               OVER (PARTITION BY b.passenger_id ORDER BY sd, flight_id) AS following
    FROM (SELECT DISTINCT passenger_id, flight_id FROM booking) b JOIN matched m USING (flight_id)
)
SELECT passenger_id, flight_id, following.id AS next_flight_id,
       (epoch_us(following.sd) - epoch_us(sa)) / 60e6 AS planned_minutes, arrival > following.left_at AS missed
FROM trips
WHERE "to" = following.origin AND following.sd >= sa AND following.sd <= sa + INTERVAL 24 HOUR
