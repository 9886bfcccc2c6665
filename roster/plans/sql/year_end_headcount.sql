-- Active workers on each 31 December, from the winning job row in force that day.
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
years AS (SELECT range AS year FROM range(2016, 2026)),
in_force AS (
    SELECT y.year, w.employee_id, w.worker_status
    FROM years y JOIN win w
      ON w.transaction_effective_date = (
          SELECT max(x.transaction_effective_date) FROM win x
          WHERE x.employee_id = w.employee_id AND x.transaction_effective_date <= make_date(y.year::INT, 12, 31))
)
SELECT y.year::INT AS year,
       count(DISTINCT CASE WHEN upper(trim(i.worker_status)) = 'ACTIVE' THEN i.employee_id END) AS headcount
FROM years y LEFT JOIN in_force i ON i.year = y.year
GROUP BY y.year
