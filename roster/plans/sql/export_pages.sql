-- Rows 5001 to 6000 of the distinct employees ordered by id.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY employee_id) AS row_number, employee_id, first_name, last_name, department
    FROM (SELECT DISTINCT * FROM employees))
WHERE row_number > 5000 AND row_number <= 6000
