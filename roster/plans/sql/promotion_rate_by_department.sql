-- 2025 promotions as a percent of active headcount per department.
WITH e AS (SELECT DISTINCT * FROM employees),
a AS (SELECT department, count(*) AS active FROM e WHERE upper(trim(worker_status)) = 'ACTIVE' GROUP BY department),
p AS (
    SELECT e.department, count(*) AS promotions
    FROM employee_transactions t JOIN e ON e.employee_id = t.employee_id
    WHERE t.transaction_group = 'job_movement' AND t.transaction_type = 'Promotion'
      AND t.effective_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY e.department)
SELECT a.department, a.active, coalesce(p.promotions, 0) AS promotions,
       round(100.0 * coalesce(p.promotions, 0) / a.active, 2)::DECIMAL(8,2) AS promotion_rate
FROM a LEFT JOIN p ON p.department IS NOT DISTINCT FROM a.department
WHERE a.active > 0
