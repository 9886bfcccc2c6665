-- Count and percent per value of several workforce categories.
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
        ELSE '' END AS status_code FROM job_win w
    WHERE w.transaction_effective_date = (SELECT max(x.transaction_effective_date) FROM job_win x
        WHERE x.employee_id = w.employee_id AND x.transaction_effective_date <= DATE '2025-12-31')
), prof AS (
    SELECT DISTINCT p.worker_id, p.date_of_birth, p.race_ethnicity,
        CASE upper(trim(p.gender)) WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' WHEN 'NON-BINARY' THEN 'Non-Binary'
            WHEN 'NOT DISCLOSED' THEN 'Not Disclosed' ELSE trim(p.gender) END AS gender
    FROM worker_profile p WHERE p.last_updated = (SELECT max(q.last_updated) FROM worker_profile q WHERE q.worker_id = p.worker_id)
), act AS (SELECT c.employee_id, p.* FROM cur c LEFT JOIN prof p ON p.worker_id = c.employee_id WHERE c.status_code = 'A'),
v AS (
    SELECT 'termination_category' AS dimension, primary_termination_category AS raw FROM job_win WHERE upper(trim(action)) = 'TERMINATION'
    UNION ALL SELECT 'action', action FROM job_win
    UNION ALL SELECT 'gender', gender FROM act
    UNION ALL SELECT 'race_ethnicity', race_ethnicity FROM act
    UNION ALL SELECT 'generation', CASE WHEN year(date_of_birth) BETWEEN 1946 AND 1964 THEN 'Baby Boomer'
        WHEN year(date_of_birth) BETWEEN 1965 AND 1980 THEN 'Gen X' WHEN year(date_of_birth) BETWEEN 1981 AND 1996 THEN 'Millennial'
        WHEN year(date_of_birth) BETWEEN 1997 AND 2012 THEN 'Gen Z' ELSE 'Unknown' END FROM act
    UNION ALL SELECT 'department_level', department_level::VARCHAR FROM departments WHERE dt = DATE '2025-12-31'
), c AS (
    SELECT dimension, CASE WHEN trim(raw) IS NULL OR trim(raw) = '' THEN 'Unknown' ELSE trim(raw) END AS value, count(*) AS count
    FROM v GROUP BY 1, 2
), p AS (
    SELECT *, round(100.0 * count / sum(count) OVER (PARTITION BY dimension), 2)::DECIMAL(5,2) AS percent,
        row_number() OVER (PARTITION BY dimension ORDER BY count DESC, value) AS r
    FROM c
)
SELECT dimension, value, count, percent FROM p WHERE dimension <> 'race_ethnicity' OR r <= 8
