SELECT 'airport_geo' AS child_table, 'airport_id' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airport_id) AS BIGINT) AS orphan_keys
FROM airport_geo x
WHERE x.airport_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x.airport_id)
UNION ALL
SELECT 'airline' AS child_table, 'base_airport' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.base_airport) AS BIGINT) AS orphan_keys
FROM airline x
WHERE x.base_airport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x.base_airport)
UNION ALL
SELECT 'airplane' AS child_table, 'airline_id' AS child_column, 'airline' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airline_id) AS BIGINT) AS orphan_keys
FROM airplane x
WHERE x.airline_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airline y WHERE y.airline_id = x.airline_id)
UNION ALL
SELECT 'airplane' AS child_table, 'type_id' AS child_column, 'airplane_type' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.type_id) AS BIGINT) AS orphan_keys
FROM airplane x
WHERE x.type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airplane_type y WHERE y.type_id = x.type_id)
UNION ALL
SELECT 'flight' AS child_table, 'from' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x."from") AS BIGINT) AS orphan_keys
FROM flight x
WHERE x."from" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x."from")
UNION ALL
SELECT 'flight' AS child_table, 'to' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x."to") AS BIGINT) AS orphan_keys
FROM flight x
WHERE x."to" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x."to")
UNION ALL
SELECT 'flight' AS child_table, 'airline_id' AS child_column, 'airline' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airline_id) AS BIGINT) AS orphan_keys
FROM flight x
WHERE x.airline_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airline y WHERE y.airline_id = x.airline_id)
UNION ALL
SELECT 'flight' AS child_table, 'airplane_id' AS child_column, 'airplane' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airplane_id) AS BIGINT) AS orphan_keys
FROM flight x
WHERE x.airplane_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airplane y WHERE y.airplane_id = x.airplane_id)
UNION ALL
SELECT 'flight' AS child_table, 'flightno' AS child_column, 'flightschedule' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.flightno) AS BIGINT) AS orphan_keys
FROM flight x
WHERE x.flightno IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flightschedule y WHERE y.flightno = x.flightno)
UNION ALL
SELECT 'flight_log' AS child_table, 'flight_id' AS child_column, 'flight' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.flight_id) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flight y WHERE y.flight_id = x.flight_id)
UNION ALL
SELECT 'booking' AS child_table, 'flight_id' AS child_column, 'flight' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.flight_id) AS BIGINT) AS orphan_keys
FROM booking x
WHERE x.flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flight y WHERE y.flight_id = x.flight_id)
UNION ALL
SELECT 'booking' AS child_table, 'passenger_id' AS child_column, 'passenger' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.passenger_id) AS BIGINT) AS orphan_keys
FROM booking x
WHERE x.passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passenger y WHERE y.passenger_id = x.passenger_id)
UNION ALL
SELECT 'passengerdetails' AS child_table, 'passenger_id' AS child_column, 'passenger' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.passenger_id) AS BIGINT) AS orphan_keys
FROM passengerdetails x
WHERE x.passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passenger y WHERE y.passenger_id = x.passenger_id)
UNION ALL
SELECT 'flight_log' AS child_table, 'from_old' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.from_old) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.from_old IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x.from_old)
UNION ALL
SELECT 'flight_log' AS child_table, 'from_new' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.from_new) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.from_new IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x.from_new)
UNION ALL
SELECT 'flight_log' AS child_table, 'to_old' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.to_old) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.to_old IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x.to_old)
UNION ALL
SELECT 'flight_log' AS child_table, 'to_new' AS child_column, 'airport' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.to_new) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.to_new IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport y WHERE y.airport_id = x.to_new)
UNION ALL
SELECT 'flight_log' AS child_table, 'airline_id_old' AS child_column, 'airline' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airline_id_old) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.airline_id_old IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airline y WHERE y.airline_id = x.airline_id_old)
UNION ALL
SELECT 'flight_log' AS child_table, 'airline_id_new' AS child_column, 'airline' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airline_id_new) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.airline_id_new IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airline y WHERE y.airline_id = x.airline_id_new)
UNION ALL
SELECT 'flight_log' AS child_table, 'airplane_id_old' AS child_column, 'airplane' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airplane_id_old) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.airplane_id_old IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airplane y WHERE y.airplane_id = x.airplane_id_old)
UNION ALL
SELECT 'flight_log' AS child_table, 'airplane_id_new' AS child_column, 'airplane' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.airplane_id_new) AS BIGINT) AS orphan_keys
FROM flight_log x
WHERE x.airplane_id_new IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airplane y WHERE y.airplane_id = x.airplane_id_new)
