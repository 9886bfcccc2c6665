-- Active count, average and maximum tenure per department.
SELECT department, count(*) AS employees, round(avg(years_of_service), 1)::DECIMAL(6,1) AS avg_tenure,
       max(years_of_service)::INT AS max_tenure
FROM (SELECT DISTINCT * FROM employees) e WHERE upper(trim(worker_status)) = 'ACTIVE'
GROUP BY department
