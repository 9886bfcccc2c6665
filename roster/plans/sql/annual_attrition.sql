-- Hires, terminations and attrition per year over winning job rows.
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
), years AS (SELECT range AS year FROM range(2016, 2026)),
ye AS (
    SELECT y.year, count(DISTINCT CASE WHEN upper(trim(w.worker_status)) = 'ACTIVE' THEN w.employee_id END) AS hc
    FROM years y LEFT JOIN job_win w ON w.transaction_effective_date = (
        SELECT max(x.transaction_effective_date) FROM job_win x
        WHERE x.employee_id = w.employee_id AND x.transaction_effective_date <= make_date(y.year::INT, 12, 31))
    GROUP BY y.year
)
SELECT ye.year::INT AS year,
    (SELECT count(*) FROM job_win w WHERE year(w.transaction_effective_date) = ye.year AND upper(trim(w.action)) = 'HIRE') AS hires,
    (SELECT count(*) FROM job_win w WHERE year(w.transaction_effective_date) = ye.year AND upper(trim(w.action)) = 'TERMINATION') AS terminations,
    ye.hc AS year_end_headcount,
    round(100.0 * (SELECT count(*) FROM job_win w WHERE year(w.transaction_effective_date) = ye.year AND upper(trim(w.action)) = 'TERMINATION')
          / greatest(ye.hc, 1), 2)::DECIMAL(10,2) AS attrition_rate
FROM ye
