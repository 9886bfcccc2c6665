-- Active employees and rounded average, minimum and maximum salary per job level.
SELECT job_level, count(*) AS employees, round(avg(base_salary), 0)::DECIMAL(15,0) AS avg_salary,
       min(base_salary) AS min_salary, max(base_salary) AS max_salary
FROM (SELECT DISTINCT * FROM employees) e
WHERE upper(trim(worker_status)) = 'ACTIVE'
GROUP BY job_level
