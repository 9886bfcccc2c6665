-- Gender counts and shares within each department (active employees).
WITH a AS (SELECT DISTINCT * FROM employees WHERE upper(trim(worker_status)) = 'ACTIVE'),
g AS (SELECT department, gender, count(DISTINCT employee_id) AS employees FROM a GROUP BY department, gender)
SELECT g.department, g.gender, g.employees,
       round(100.0 * g.employees / (SELECT count(DISTINCT employee_id) FROM a WHERE a.department IS NOT DISTINCT FROM g.department), 2)::DECIMAL(5,2) AS percent
FROM g
