-- Raw worker status spellings with canonical labels and row counts.
SELECT worker_status,
    CASE upper(trim(worker_status)) WHEN 'ACTIVE' THEN 'Active' WHEN 'ON LEAVE' THEN 'On Leave'
        WHEN 'TERMINATED' THEN 'Terminated' ELSE 'Inactive' END AS canonical,
    count(*) AS rows
FROM worker_job GROUP BY worker_status
