WITH entries AS (SELECT DISTINCT ON (flight_log_id) * FROM flight_log),
kinds AS (
  SELECT flight_log_id, log_date, 'times' AS kind FROM entries
  WHERE departure_old IS DISTINCT FROM departure_new OR arrival_old IS DISTINCT FROM arrival_new
  UNION ALL SELECT flight_log_id, log_date, 'airplane' FROM entries WHERE airplane_id_old IS DISTINCT FROM airplane_id_new
  UNION ALL SELECT flight_log_id, log_date, 'destination' FROM entries WHERE to_old IS DISTINCT FROM to_new
  UNION ALL SELECT flight_log_id, log_date, 'carrier' FROM entries
  WHERE airline_id_old IS DISTINCT FROM airline_id_new OR flightno_old IS DISTINCT FROM flightno_new
)
SELECT CAST(date_trunc('month', log_date) AS DATE) AS month, kind, count(*) AS entries
FROM kinds GROUP BY 1, 2
