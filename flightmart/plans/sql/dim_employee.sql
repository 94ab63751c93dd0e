SELECT firstname, lastname, birthdate, sex, department, salary, city, country, employee_id FROM employee
