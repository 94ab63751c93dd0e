SELECT booking_id, flight_id, passenger_id, seat, price FROM booking ORDER BY booking_id
