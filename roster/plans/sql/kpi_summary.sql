-- One-row summary at the latest month-end snapshot.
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
), cur AS (
    SELECT w.*, CASE upper(trim(w.worker_status))
        WHEN 'ACTIVE' THEN 'A'
        WHEN 'ON LEAVE' THEN 'L'
        WHEN 'TERMINATED' THEN CASE
            WHEN DATE '2025-12-31' <= w.pay_through_date AND w.termination_date < w.pay_through_date THEN 'U'
            WHEN coalesce(w.retired, false) THEN 'R'
            WHEN upper(trim(w.primary_termination_reason)) = 'TER-DEA' THEN 'D'
            ELSE 'T' END
        ELSE '' END AS status_code
    FROM job_win w
    WHERE w.transaction_effective_date = (
        SELECT max(x.transaction_effective_date) FROM job_win x
        WHERE x.employee_id = w.employee_id AND x.transaction_effective_date <= DATE '2025-12-31')
), act AS (SELECT * FROM cur WHERE status_code = 'A'),
cur_pay AS (
    SELECT a.employee_id, a.job_profile_id, p.compensation_grade_proposed, p.base_pay_proposed_amount
    FROM act a LEFT JOIN pay_win p ON p.employee_id = a.employee_id AND p.transaction_effective_date = (
        SELECT max(x.transaction_effective_date) FROM pay_win x
        WHERE x.employee_id = a.employee_id AND x.transaction_effective_date <= DATE '2025-12-31')
), snap AS (
    SELECT a.employee_id, a.supervisory_organization,
        (SELECT co.organization_id FROM org_win co WHERE co.employee_id = a.employee_id AND co.org_type = 'Company'
            AND co.transaction_effective_date = (SELECT max(x.transaction_effective_date) FROM org_win x
                WHERE x.employee_id = a.employee_id AND x.org_type = 'Company' AND x.transaction_effective_date <= DATE '2025-12-31')) AS company_id,
        (SELECT p.base_pay_proposed_amount FROM pay_win p WHERE p.employee_id = a.employee_id
            AND p.transaction_effective_date = (SELECT max(x.transaction_effective_date) FROM pay_win x
                WHERE x.employee_id = a.employee_id AND x.transaction_effective_date <= DATE '2025-12-31')) AS pay
    FROM act a
), spine AS (
    SELECT employee_id, transaction_effective_date AS d FROM job_win
    UNION SELECT employee_id, transaction_effective_date FROM pay_win
    UNION SELECT employee_id, transaction_effective_date FROM org_win
)
SELECT DATE '2025-12-31' AS latest_snapshot_date, count(DISTINCT employee_id) AS headcount,
    (SELECT count(*) FROM spine WHERE d <= DATE '2025-12-31') AS movement_rows,
    round(avg(pay) FILTER (WHERE pay > 0), 2)::DECIMAL(19,2) AS avg_base_pay,
    count(DISTINCT company_id) AS company_count, count(DISTINCT supervisory_organization) AS department_count
FROM snap
