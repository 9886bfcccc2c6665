-- Active employees and average salary per business unit.
SELECT business_unit, count(DISTINCT employee_id) AS active, round(avg(base_salary), 2)::DECIMAL(15,2) AS avg_salary
FROM (SELECT DISTINCT * FROM employees) e
WHERE upper(trim(worker_status)) = 'ACTIVE'
GROUP BY business_unit
