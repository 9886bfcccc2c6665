-- Active employees hired from 2025-12-01 to 2025-12-31.
SELECT employee_id, first_name || ' ' || last_name AS full_name, hire_date, department, business_title
FROM (SELECT DISTINCT * FROM employees) e
WHERE upper(trim(worker_status)) = 'ACTIVE' AND hire_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
