-- Most recently updated profile per worker, gender normalised.
SELECT DISTINCT p.worker_id, p.last_updated, p.preferred_full_name, p.date_of_birth,
    CASE upper(trim(p.gender))
        WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female'
        WHEN 'NON-BINARY' THEN 'Non-Binary' WHEN 'NOT DISCLOSED' THEN 'Not Disclosed'
        ELSE trim(p.gender) END AS gender,
    p.race_ethnicity, p.email_work
FROM worker_profile p
WHERE p.last_updated = (SELECT max(q.last_updated) FROM worker_profile q WHERE q.worker_id = p.worker_id)
