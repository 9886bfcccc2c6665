-- Hire, transfer and promotion events of a load before 2025-07-01, plus later ones with new source ids.
WITH ev AS (
    SELECT l.cutoff, w.*
    FROM (SELECT TIMESTAMP '2025-07-01 00:00:00' AS cutoff UNION ALL SELECT TIMESTAMP '9999-01-01 00:00:00') l,
    LATERAL (
        SELECT * FROM (
            SELECT j.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date
                ORDER BY transaction_entry_date DESC, sequence_number, transaction_wid) AS rn
            FROM (SELECT DISTINCT * FROM worker_job) j
            WHERE j.transaction_entry_date < l.cutoff
              AND NOT EXISTS (SELECT 1 FROM rescinds r WHERE r.workday_id = j.transaction_wid
                              AND upper(trim(r.idp_table)) = 'INT095E' AND r.rescinded_moment < l.cutoff))
        WHERE rn = 1) w
), e AS (
    SELECT cutoff, transaction_wid AS source_id, employee_id, transaction_effective_date AS event_date,
        CASE upper(trim(action_reason)) WHEN 'HIRE' THEN 'hire' WHEN 'HIRE > REHIRE' THEN 'hire' WHEN 'TRANSFER' THEN 'transfer'
            WHEN 'PROMOTION' THEN 'promotion' END AS event_type,
        lag(job_profile_id) OVER (PARTITION BY cutoff, employee_id ORDER BY transaction_effective_date) AS from_job_profile_id,
        job_profile_id AS to_job_profile_id,
        lag(supervisory_organization) OVER (PARTITION BY cutoff, employee_id ORDER BY transaction_effective_date) AS from_sup_org,
        supervisory_organization AS to_sup_org
    FROM ev
), first_load AS (SELECT * FROM e WHERE cutoff = TIMESTAMP '2025-07-01 00:00:00' AND event_type IS NOT NULL)
SELECT source_id, employee_id, event_date, event_type, from_job_profile_id, to_job_profile_id, from_sup_org, to_sup_org FROM first_load
UNION ALL
SELECT source_id, employee_id, event_date, event_type, from_job_profile_id, to_job_profile_id, from_sup_org, to_sup_org FROM e
WHERE cutoff = TIMESTAMP '9999-01-01 00:00:00' AND event_type IS NOT NULL AND source_id NOT IN (SELECT source_id FROM first_load)
