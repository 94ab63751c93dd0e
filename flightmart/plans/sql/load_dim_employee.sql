WITH dim_employee_keyed AS (
  SELECT row_number() OVER (ORDER BY employee_id NULLS FIRST, firstname NULLS FIRST, lastname NULLS FIRST, birthdate NULLS FIRST, sex NULLS FIRST, department NULLS FIRST, salary NULLS FIRST, city NULLS FIRST, country NULLS FIRST) AS employee_key, firstname, lastname, birthdate, sex, department, salary, city, country, employee_id
  FROM employee
)
SELECT employee_key, firstname, lastname, birthdate, sex, department, salary, city, country, employee_id FROM dim_employee_keyed
