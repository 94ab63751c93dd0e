SELECT booking_id, flight_id, passenger_id, seat, price FROM booking
WHERE booking_id >= 55000000 AND booking_id < 56000000
ORDER BY booking_id
