SELECT airport_id, CAST(latitude AS DECIMAL(9, 6)) AS latitude, CAST(longitude AS DECIMAL(9, 6)) AS longitude FROM airport_geo
