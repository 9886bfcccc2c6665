-- Intersections of job and pay intervals (a range join), plus job intervals overlapping no pay.
WITH job_r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT095E' GROUP BY workday_id
), job_live AS (
    SELECT DISTINCT j.* FROM worker_job j WHERE NOT EXISTS (SELECT 1 FROM job_r r WHERE r.workday_id = j.transaction_wid)
), job_win AS (
    SELECT * FROM (
        SELECT l.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date
            ORDER BY transaction_entry_date DESC, sequence_number, transaction_wid) AS rn
        FROM job_live l) WHERE rn = 1
), pay_r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT098' GROUP BY workday_id
), pay_win AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date
            ORDER BY transaction_entry_moment DESC, transaction_wid) AS rn
        FROM (SELECT DISTINCT * FROM worker_compensation) c
        WHERE NOT EXISTS (SELECT 1 FROM pay_r r WHERE r.workday_id = c.transaction_wid)) WHERE rn = 1
), org_r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT096' GROUP BY workday_id
), org_typed AS (
    SELECT o.*, CASE
        WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') IN ('costcenter', 'costcentre') THEN 'Cost Center'
        WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') = 'company' THEN 'Company'
        WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') LIKE 'supervisory%' THEN 'Supervisory'
        ELSE 'Other' END AS org_type
    FROM (SELECT DISTINCT * FROM worker_organization) o
    WHERE NOT EXISTS (SELECT 1 FROM org_r r WHERE r.workday_id = o.transaction_wid)
), org_win AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date, org_type
            ORDER BY transaction_entry_date DESC, sequence_number, transaction_wid) AS rn
        FROM org_typed o) WHERE rn = 1
), jh AS (
    SELECT w.*, transaction_effective_date AS f,
        coalesce(lead(transaction_effective_date) OVER (PARTITION BY employee_id ORDER BY transaction_effective_date) - 1, DATE '9999-12-31') AS t
    FROM job_win w
), ph AS (
    SELECT p.*, transaction_effective_date AS f,
        coalesce(lead(transaction_effective_date) OVER (PARTITION BY employee_id ORDER BY transaction_effective_date) - 1, DATE '9999-12-31') AS t
    FROM pay_win p
)
SELECT j.employee_id, greatest(j.f, p.f) AS overlap_from, least(j.t, p.t) AS overlap_to, j.f AS job_from, p.f AS pay_from,
    j.job_profile_id, p.base_pay_proposed_amount
FROM jh j JOIN ph p ON p.employee_id = j.employee_id AND greatest(j.f, p.f) <= least(j.t, p.t)
UNION ALL
SELECT j.employee_id, j.f, j.t, j.f, NULL, j.job_profile_id, NULL
FROM jh j WHERE NOT EXISTS (SELECT 1 FROM ph p WHERE p.employee_id = j.employee_id AND greatest(j.f, p.f) <= least(j.t, p.t))
