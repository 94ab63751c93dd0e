WITH booking_chunk_rows AS (SELECT booking_id, flight_id, passenger_id, seat, price FROM booking WHERE booking_id >= 55000000 AND booking_id < 56000000),
fact_booking_keyed AS (
  SELECT row_number() OVER (ORDER BY booking_id NULLS FIRST, flight_id NULLS FIRST, passenger_id NULLS FIRST, seat NULLS FIRST, price NULLS FIRST) AS booking_key, booking_id, flight_id, passenger_id, seat, price
  FROM booking_chunk_rows
)
SELECT booking_key, booking_id, flight_id, passenger_id, seat, price FROM fact_booking_keyed
