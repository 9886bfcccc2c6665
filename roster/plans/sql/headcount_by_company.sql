-- Active workers at the latest snapshot by company.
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
), months AS (
    SELECT last_day(DATE '2024-01-01' + to_months(m::INT)) AS s FROM range(0, 24) t(m)
), keyed AS (
    SELECT m.s, e.employee_id,
        (SELECT max(x.transaction_effective_date) FROM job_win x WHERE x.employee_id = e.employee_id AND x.transaction_effective_date <= m.s) AS jd,
        (SELECT max(x.transaction_effective_date) FROM pay_win x WHERE x.employee_id = e.employee_id AND x.transaction_effective_date <= m.s) AS pd,
        (SELECT max(x.transaction_effective_date) FROM org_win x WHERE x.employee_id = e.employee_id AND x.org_type = 'Company' AND x.transaction_effective_date <= m.s) AS cod
    FROM months m CROSS JOIN (SELECT DISTINCT employee_id FROM job_win) e
), rows_at AS (
    SELECT k.s, k.employee_id, CASE upper(trim(j.worker_status))
        WHEN 'ACTIVE' THEN 'A'
        WHEN 'ON LEAVE' THEN 'L'
        WHEN 'TERMINATED' THEN CASE
            WHEN k.s <= j.pay_through_date AND j.termination_date < j.pay_through_date THEN 'U'
            WHEN coalesce(j.retired, false) THEN 'R'
            WHEN upper(trim(j.primary_termination_reason)) = 'TER-DEA' THEN 'D'
            ELSE 'T' END
        ELSE '' END AS status_code,
        j.job_profile_id, j.supervisory_organization, j.location,
        co.organization_id AS company_id, p.compensation_grade_proposed, p.base_pay_proposed_amount
    FROM keyed k
    JOIN job_win j ON j.employee_id = k.employee_id AND j.transaction_effective_date = k.jd
    LEFT JOIN pay_win p ON p.employee_id = k.employee_id AND p.transaction_effective_date = k.pd
    LEFT JOIN org_win co ON co.employee_id = k.employee_id AND co.org_type = 'Company' AND co.transaction_effective_date = k.cod
), hc AS (
SELECT s AS snapshot_date, employee_id, status_code, CASE WHEN status_code = 'A' THEN 1 ELSE 0 END AS headcount,
    job_profile_id, supervisory_organization, location, company_id, compensation_grade_proposed, base_pay_proposed_amount
FROM rows_at WHERE status_code IN ('A', 'L')
), la AS (SELECT * FROM hc WHERE snapshot_date = (SELECT max(snapshot_date) FROM hc) AND status_code = 'A')
SELECT coalesce(company_id, 'Unknown') AS company_id, count(DISTINCT employee_id) AS headcount FROM la GROUP BY 1
