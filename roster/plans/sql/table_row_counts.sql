-- Stored rows per table, per layer and in total.
WITH c AS (
    SELECT 'feed' AS layer, 'worker_job' AS table_name, count(*) AS rows FROM worker_job
    UNION ALL SELECT 'feed', 'worker_organization', count(*) FROM worker_organization
    UNION ALL SELECT 'feed', 'worker_compensation', count(*) FROM worker_compensation
    UNION ALL SELECT 'feed', 'rescinds', count(*) FROM rescinds
    UNION ALL SELECT 'feed', 'worker_profile', count(*) FROM worker_profile
    UNION ALL SELECT 'feed', 'feed_lines', count(*) FROM feed_lines
    UNION ALL SELECT 'reference', 'departments', count(*) FROM departments
    UNION ALL SELECT 'reference', 'job_profiles', count(*) FROM job_profiles
    UNION ALL SELECT 'reference', 'grade_profiles', count(*) FROM grade_profiles
    UNION ALL SELECT 'reference', 'locations', count(*) FROM locations
    UNION ALL SELECT 'flat', 'employees', count(*) FROM employees
    UNION ALL SELECT 'flat', 'employee_transactions', count(*) FROM employee_transactions
)
SELECT layer, table_name, sum(rows)::BIGINT AS rows FROM c GROUP BY ROLLUP (layer, table_name)
