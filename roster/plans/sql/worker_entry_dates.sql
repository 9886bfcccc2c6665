-- Start of the final unbroken run of each attribute up to 2025-12-31.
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
), h AS (SELECT * FROM job_win WHERE transaction_effective_date <= DATE '2025-12-31'),
last_row AS (
    SELECT h.* FROM h WHERE transaction_effective_date = (SELECT max(x.transaction_effective_date) FROM h x WHERE x.employee_id = h.employee_id)
)
SELECT l.employee_id,
    coalesce((SELECT min(x.transaction_effective_date) FROM h x WHERE x.employee_id = l.employee_id AND x.transaction_effective_date >
        coalesce((SELECT max(y.transaction_effective_date) FROM h y WHERE y.employee_id = l.employee_id
                  AND y.supervisory_organization IS DISTINCT FROM l.supervisory_organization), DATE '0001-01-01')), l.transaction_effective_date) AS department_entry_date,
    coalesce((SELECT min(x.transaction_effective_date) FROM h x WHERE x.employee_id = l.employee_id AND x.transaction_effective_date >
        coalesce((SELECT max(y.transaction_effective_date) FROM h y WHERE y.employee_id = l.employee_id
                  AND y.job_profile_id IS DISTINCT FROM l.job_profile_id), DATE '0001-01-01')), l.transaction_effective_date) AS job_entry_date,
    coalesce((SELECT min(x.transaction_effective_date) FROM h x WHERE x.employee_id = l.employee_id AND x.transaction_effective_date >
        coalesce((SELECT max(y.transaction_effective_date) FROM h y WHERE y.employee_id = l.employee_id
                  AND y.position_id IS DISTINCT FROM l.position_id), DATE '0001-01-01')), l.transaction_effective_date) AS position_entry_date,
    coalesce((SELECT min(x.transaction_effective_date) FROM h x WHERE x.employee_id = l.employee_id AND x.transaction_effective_date >
        coalesce((SELECT max(y.transaction_effective_date) FROM h y WHERE y.employee_id = l.employee_id
                  AND y.work_model_type IS DISTINCT FROM l.work_model_type), DATE '0001-01-01')), l.transaction_effective_date) AS work_model_entry_date
FROM last_row l
