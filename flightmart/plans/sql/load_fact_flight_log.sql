WITH fact_flight_log_keyed AS (
  SELECT row_number() OVER (ORDER BY flight_log_id NULLS FIRST, log_date NULLS FIRST, "user" NULLS FIRST, flight_id NULLS FIRST, flightno_old NULLS FIRST, flightno_new NULLS FIRST, from_old NULLS FIRST, to_old NULLS FIRST, from_new NULLS FIRST, to_new NULLS FIRST, departure_old NULLS FIRST, arrival_old NULLS FIRST, departure_new NULLS FIRST, arrival_new NULLS FIRST, airplane_id_old NULLS FIRST, airplane_id_new NULLS FIRST, airline_id_old NULLS FIRST, airline_id_new NULLS FIRST, comment NULLS FIRST) AS flight_log_key, flight_log_id, log_date, "user", flight_id, flightno_old, flightno_new, from_old, to_old, from_new, to_new, departure_old, arrival_old, departure_new, arrival_new, airplane_id_old, airplane_id_new, airline_id_old, airline_id_new, comment
  FROM flight_log
)
SELECT flight_log_key, flight_log_id, log_date, "user", flight_id, flightno_old, flightno_new, from_old, to_old, from_new, to_new, departure_old, arrival_old, departure_new, arrival_new, airplane_id_old, airplane_id_new, airline_id_old, airline_id_new, comment FROM fact_flight_log_keyed
