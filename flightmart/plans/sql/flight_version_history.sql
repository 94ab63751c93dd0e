WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY log_date, flight_log_id) AS k
    FROM (SELECT DISTINCT ON (flight_log_id) * FROM flight_log)
),
versions AS (
    SELECT flight_id, 0 AS version, NULL::TIMESTAMP AS valid_from, flightno_old AS flightno, from_old AS from_airport_id, to_old AS to_airport_id,
           departure_old AS departure, arrival_old AS arrival, airplane_id_old AS airplane_id, airline_id_old AS airline_id
    FROM entries WHERE k = 1
    UNION ALL
    SELECT flight_id, k, log_date, flightno_new, from_new, to_new, departure_new, arrival_new, airplane_id_new, airline_id_new FROM entries
)
SELECT v.flight_id, v.version, v.valid_from, following.log_date AS valid_to,
       v.flightno, v.from_airport_id, v.to_airport_id, v.departure, v.arrival, v.airplane_id, v.airline_id,
       CASE WHEN v.version > 0 THEN
           e.flightno_old IS NOT DISTINCT FROM p.flightno AND e.from_old IS NOT DISTINCT FROM p.from_airport_id
           AND e.to_old IS NOT DISTINCT FROM p.to_airport_id AND e.departure_old IS NOT DISTINCT FROM p.departure
           AND e.arrival_old IS NOT DISTINCT FROM p.arrival AND e.airplane_id_old IS NOT DISTINCT FROM p.airplane_id
           AND e.airline_id_old IS NOT DISTINCT FROM p.airline_id END AS follows_on
FROM versions v
LEFT JOIN entries following ON following.flight_id = v.flight_id AND following.k = v.version + 1
LEFT JOIN entries e ON e.flight_id = v.flight_id AND e.k = v.version
LEFT JOIN versions p ON p.flight_id = v.flight_id AND p.version = v.version - 1
