WITH dim_airplane_rows AS (
  SELECT p.capacity, p.type_id, t.identifier AS type_identifier, t.description AS type_description,
         p.airline_id, p.airplane_id
  FROM airplane p LEFT JOIN airplane_type t ON p.type_id = t.type_id
),
dim_airplane_keyed AS (
  SELECT row_number() OVER (ORDER BY airplane_id NULLS FIRST, capacity NULLS FIRST, type_id NULLS FIRST, type_identifier NULLS FIRST, type_description NULLS FIRST, airline_id NULLS FIRST) AS airplane_key, capacity, type_id, type_identifier, type_description, airline_id, airplane_id
  FROM dim_airplane_rows
)
SELECT airplane_key, capacity, type_id, type_identifier, type_description, airline_id, airplane_id FROM dim_airplane_keyed
