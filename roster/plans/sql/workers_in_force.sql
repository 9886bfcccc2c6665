-- The winning job row whose interval contains 2025-12-31, per worker.
WITH r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT095E' GROUP BY workday_id
), live AS (
    SELECT DISTINCT j.* FROM worker_job j
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.workday_id = j.transaction_wid)
), ranked AS (
    SELECT l.*, row_number() OVER (
        PARTITION BY employee_id, transaction_effective_date
        ORDER BY transaction_entry_date DESC, sequence_number, transaction_wid) AS rn
    FROM live l
), win AS (SELECT * FROM ranked WHERE rn = 1),
latest AS (
    SELECT employee_id, max(transaction_effective_date) AS d
    FROM win WHERE transaction_effective_date <= DATE '2025-12-31' GROUP BY employee_id
)
SELECT
    w.employee_id,
    w.transaction_effective_date AS effective_from,
    CASE upper(trim(w.worker_status))
        WHEN 'ACTIVE' THEN 'A'
        WHEN 'ON LEAVE' THEN 'L'
        WHEN 'TERMINATED' THEN CASE
            WHEN DATE '2025-12-31' <= w.pay_through_date AND w.termination_date < w.pay_through_date THEN 'U'
            WHEN coalesce(w.retired, false) THEN 'R'
            WHEN upper(trim(w.primary_termination_reason)) = 'TER-DEA' THEN 'D'
            ELSE 'T' END
        ELSE '' END AS status_code,
    w.job_profile_id, w.supervisory_organization, w.location, w.manager_id,
    w.worker_type, w.worker_sub_type, w.work_model_type
FROM win w JOIN latest l ON l.employee_id = w.employee_id AND l.d = w.transaction_effective_date
