SELECT flightno, arrival,
       CAST(CAST(substr(arrival, 1, 2) AS INTEGER) * 3600 + CAST(substr(arrival, 4, 2) AS INTEGER) * 60
            + CAST(substr(arrival, 7, 2) AS INTEGER) AS INTEGER) AS arrival_seconds
FROM flightschedule
