-- Status code changes per worker with the supervisory organization in force.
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
), coded AS (
    SELECT w.employee_id, w.transaction_effective_date AS event_date, w.transaction_wid,
        CASE upper(trim(w.worker_status))
        WHEN 'ACTIVE' THEN 'A'
        WHEN 'ON LEAVE' THEN 'L'
        WHEN 'TERMINATED' THEN CASE
            WHEN w.transaction_effective_date <= w.pay_through_date AND w.termination_date < w.pay_through_date THEN 'U'
            WHEN coalesce(w.retired, false) THEN 'R'
            WHEN upper(trim(w.primary_termination_reason)) = 'TER-DEA' THEN 'D'
            ELSE 'T' END
        ELSE '' END AS status_code
    FROM job_win w
), seq AS (
    SELECT *, lag(status_code) OVER (PARTITION BY employee_id ORDER BY event_date) AS prior_status_code FROM coded
)
SELECT s.employee_id, s.event_date, s.status_code, s.prior_status_code,
    (SELECT o.organization_id FROM org_win o WHERE o.employee_id = s.employee_id AND o.org_type = 'Supervisory'
        AND o.transaction_effective_date = (SELECT max(x.transaction_effective_date) FROM org_win x
            WHERE x.employee_id = s.employee_id AND x.org_type = 'Supervisory' AND x.transaction_effective_date <= s.event_date)) AS sup_org_id,
    s.transaction_wid AS source_id
FROM seq s WHERE s.prior_status_code IS NULL OR s.status_code <> s.prior_status_code
