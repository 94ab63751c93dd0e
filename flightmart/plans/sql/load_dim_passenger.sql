WITH dim_passenger_rows AS (
  SELECT p.passenger_id, p.passportno, p.firstname, p.lastname, d.street AS address, d.city,
         d.sex AS gender, d.birthdate, d.zip
  FROM passenger p LEFT JOIN passengerdetails d ON p.passenger_id = d.passenger_id
),
dim_passenger_src AS (SELECT *, CAST(NULL AS VARCHAR) AS country FROM dim_passenger_rows),
dim_passenger_keyed AS (
  SELECT row_number() OVER (ORDER BY passenger_id NULLS FIRST, passportno NULLS FIRST, firstname NULLS FIRST, lastname NULLS FIRST, address NULLS FIRST, city NULLS FIRST, country NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST, zip NULLS FIRST) AS passenger_key, passportno, firstname, lastname, address, city, country, passenger_id, gender, birthdate, zip
  FROM dim_passenger_src
)
SELECT passenger_key, passportno, firstname, lastname, address, city, country, passenger_id, gender, birthdate, zip FROM dim_passenger_keyed
