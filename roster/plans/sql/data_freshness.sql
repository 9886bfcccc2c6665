-- Latest load or update time and row count per table.
SELECT 'worker_job' AS table_name, max(transaction_entry_date) AS latest, count(*) AS rows FROM worker_job
UNION ALL SELECT 'worker_organization', max(transaction_entry_date), count(*) FROM worker_organization
UNION ALL SELECT 'worker_compensation', max(transaction_entry_moment), count(*) FROM worker_compensation
UNION ALL SELECT 'rescinds', max(rescinded_moment), count(*) FROM rescinds
UNION ALL SELECT 'worker_profile', max(last_updated), count(*) FROM worker_profile
UNION ALL SELECT 'feed_lines', max(dt)::TIMESTAMP, count(*) FROM feed_lines
UNION ALL SELECT 'departments', max(dt)::TIMESTAMP, count(*) FROM departments
UNION ALL SELECT 'job_profiles', max(dt)::TIMESTAMP, count(*) FROM job_profiles
UNION ALL SELECT 'grade_profiles', max(dt)::TIMESTAMP, count(*) FROM grade_profiles
UNION ALL SELECT 'locations', max(dt)::TIMESTAMP, count(*) FROM locations
UNION ALL SELECT 'employees', max(loaded_at), count(*) FROM employees
UNION ALL SELECT 'employee_transactions', max(loaded_at), count(*) FROM employee_transactions
