-- Worker keys of the job feed against the profile feed.
SELECT coalesce(a.k, b.k) AS worker_id,
    CASE WHEN a.k IS NOT NULL AND b.k IS NOT NULL THEN 'both' WHEN a.k IS NOT NULL THEN 'only_job' ELSE 'only_profile' END AS side
FROM (SELECT DISTINCT employee_id AS k FROM worker_job) a
FULL OUTER JOIN (SELECT DISTINCT worker_id AS k FROM worker_profile) b ON a.k = b.k
