-- Active employees and managers by job level and management level.
SELECT job_level, management_level, count(*) AS active, count(*) FILTER (WHERE is_manager) AS managers
FROM (SELECT DISTINCT * FROM employees) e WHERE upper(trim(worker_status)) = 'ACTIVE'
GROUP BY job_level, management_level
