WITH dim_airplane_rows AS (
  SELECT p.capacity, p.type_id, t.identifier AS type_identifier, t.description AS type_description,
         p.airline_id, p.airplane_id
  FROM airplane p LEFT JOIN airplane_type t ON p.type_id = t.type_id
)
SELECT * FROM dim_airplane_rows
