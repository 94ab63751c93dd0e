WITH dim_passenger_rows AS (
  SELECT p.passenger_id, p.passportno, p.firstname, p.lastname, d.street AS address, d.city,
         d.sex AS gender, d.birthdate, d.zip
  FROM passenger p LEFT JOIN passengerdetails d ON p.passenger_id = d.passenger_id
)
SELECT passportno, firstname, lastname, address, city, CAST(NULL AS VARCHAR) AS country, passenger_id, gender, birthdate, zip
FROM dim_passenger_rows
