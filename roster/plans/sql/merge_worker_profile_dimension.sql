-- Profile versions per worker: one per update date (later update kept), first from 1900-01-01.
WITH p AS (SELECT DISTINCT * FROM worker_profile WHERE worker_id IS NOT NULL),
day AS (
    SELECT * FROM (
        SELECT p.*, last_updated::DATE AS d, row_number() OVER (PARTITION BY worker_id, last_updated::DATE ORDER BY last_updated DESC) AS rn FROM p)
    WHERE rn = 1
)
SELECT worker_id,
    CASE WHEN d = min(d) OVER (PARTITION BY worker_id) THEN DATE '1900-01-01' ELSE d END AS valid_from,
    coalesce(lead(d) OVER (PARTITION BY worker_id ORDER BY d) - 1, DATE '9999-12-31') AS valid_to,
    lead(d) OVER (PARTITION BY worker_id ORDER BY d) IS NULL AS is_current,
    preferred_full_name, date_of_birth, gender, race_ethnicity
FROM day
