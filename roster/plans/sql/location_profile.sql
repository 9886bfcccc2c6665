-- Active employees, managers and average tenure by country and location.
SELECT country, location, count(*) AS active, count(*) FILTER (WHERE is_manager) AS managers,
       round(avg(years_of_service), 1)::DECIMAL(6,1) AS avg_tenure
FROM (SELECT DISTINCT * FROM employees) e WHERE upper(trim(worker_status)) = 'ACTIVE'
GROUP BY country, location
