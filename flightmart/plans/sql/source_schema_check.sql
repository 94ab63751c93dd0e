WITH required(table_name, column_name) AS (VALUES
  ('airline', 'airline_id'),
  ('airline', 'iata'),
  ('airline', 'airlinename'),
  ('airline', 'base_airport'),
  ('airport', 'airport_id'),
  ('airport', 'iata'),
  ('airport', 'icao'),
  ('airport', 'name'),
  ('airport_geo', 'airport_id'),
  ('airport_geo', 'city'),
  ('airport_geo', 'country'),
  ('airport_geo', 'latitude'),
  ('airport_geo', 'longitude'),
  ('airplane', 'airplane_id'),
  ('airplane', 'capacity'),
  ('airplane', 'type_id'),
  ('airplane', 'airline_id'),
  ('airplane_type', 'type_id'),
  ('airplane_type', 'identifier'),
  ('airplane_type', 'description'),
  ('employee', 'employee_id'),
  ('employee', 'firstname'),
  ('employee', 'lastname'),
  ('employee', 'birthdate'),
  ('employee', 'sex'),
  ('employee', 'department'),
  ('employee', 'salary'),
  ('employee', 'city'),
  ('employee', 'country'),
  ('flightschedule', 'flightno'),
  ('flightschedule', 'departure'),
  ('flightschedule', 'arrival'),
  ('flightschedule', 'monday'),
  ('flightschedule', 'tuesday'),
  ('flightschedule', 'wednesday'),
  ('flightschedule', 'thursday'),
  ('flightschedule', 'friday'),
  ('flightschedule', 'saturday'),
  ('flightschedule', 'sunday'),
  ('passenger', 'passenger_id'),
  ('passenger', 'passportno'),
  ('passenger', 'firstname'),
  ('passenger', 'lastname'),
  ('passengerdetails', 'passenger_id'),
  ('passengerdetails', 'street'),
  ('passengerdetails', 'city'),
  ('passengerdetails', 'sex'),
  ('passengerdetails', 'birthdate'),
  ('passengerdetails', 'zip'),
  ('flight', 'flight_id'),
  ('flight', 'flightno'),
  ('flight', 'from'),
  ('flight', 'to'),
  ('flight', 'departure'),
  ('flight', 'arrival'),
  ('flight', 'airline_id'),
  ('flight', 'airplane_id'),
  ('booking', 'booking_id'),
  ('booking', 'flight_id'),
  ('booking', 'passenger_id'),
  ('booking', 'seat'),
  ('booking', 'price'),
  ('flight_log', 'flight_log_id'),
  ('flight_log', 'log_date'),
  ('flight_log', 'user'),
  ('flight_log', 'flight_id'),
  ('flight_log', 'flightno_old'),
  ('flight_log', 'flightno_new'),
  ('flight_log', 'from_old'),
  ('flight_log', 'to_old'),
  ('flight_log', 'from_new'),
  ('flight_log', 'to_new'),
  ('flight_log', 'departure_old'),
  ('flight_log', 'arrival_old'),
  ('flight_log', 'departure_new'),
  ('flight_log', 'arrival_new'),
  ('flight_log', 'airplane_id_old'),
  ('flight_log', 'airplane_id_new'),
  ('flight_log', 'airline_id_old'),
  ('flight_log', 'airline_id_new'),
  ('flight_log', 'comment')
),
present AS (SELECT DISTINCT lower(table_name) AS table_name, lower(column_name) AS column_name FROM information_schema.columns)
SELECT r.table_name,
       coalesce(list_sort(list(r.column_name) FILTER (WHERE p.column_name IS NULL)), []) AS missing_columns
FROM required r LEFT JOIN present p ON r.table_name = p.table_name AND lower(r.column_name) = p.column_name
GROUP BY r.table_name
