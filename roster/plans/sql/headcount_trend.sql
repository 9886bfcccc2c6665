-- Active and on-leave workers at each of the 24 month-ends to 2025-12-31.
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
months AS (
    SELECT last_day(DATE '2024-01-01' + to_months(m::INT)) AS s FROM range(0, 24) t(m)
), at_s AS (
    SELECT m.s, w.*
    FROM months m JOIN win w
      ON w.transaction_effective_date = (
          SELECT max(x.transaction_effective_date) FROM win x
          WHERE x.employee_id = w.employee_id AND x.transaction_effective_date <= m.s)
), coded AS (
    SELECT s, employee_id,
        CASE upper(trim(worker_status))
            WHEN 'ACTIVE' THEN 'A'
            WHEN 'ON LEAVE' THEN 'L'
            WHEN 'TERMINATED' THEN CASE
                WHEN s <= pay_through_date AND termination_date < pay_through_date THEN 'U'
                WHEN coalesce(retired, false) THEN 'R'
                WHEN upper(trim(primary_termination_reason)) = 'TER-DEA' THEN 'D'
                ELSE 'T' END
            ELSE '' END AS code
    FROM at_s
)
SELECT s AS snapshot_date,
       count(DISTINCT CASE WHEN code = 'A' THEN employee_id END) AS active,
       count(DISTINCT CASE WHEN code = 'L' THEN employee_id END) AS on_leave,
       count(CASE WHEN code = 'A' THEN 1 END) AS headcount_sum
FROM coded WHERE code IN ('A', 'L')
GROUP BY s
