-- Active employees with their manager's name and status and their direct reports.
WITH e AS (SELECT DISTINCT * FROM employees), a AS (SELECT * FROM e WHERE upper(trim(worker_status)) = 'ACTIVE')
SELECT a.employee_id, a.first_name || ' ' || a.last_name AS full_name, a.department, a.manager_employee_id,
       m.first_name || ' ' || m.last_name AS manager_name, m.worker_status AS manager_status,
       (SELECT count(DISTINCT r.employee_id) FROM a r WHERE r.manager_employee_id = a.employee_id) AS direct_reports
FROM a LEFT JOIN e m ON m.employee_id = a.manager_employee_id
