-- Twelve-month terminations as a percent of active headcount per department.
WITH e AS (SELECT DISTINCT * FROM employees), agg AS (
    SELECT department,
        count(DISTINCT CASE WHEN upper(trim(worker_status)) = 'TERMINATED'
            AND termination_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN employee_id END) AS terminations,
        count(DISTINCT CASE WHEN upper(trim(worker_status)) = 'ACTIVE' THEN employee_id END) AS active
    FROM e GROUP BY department
)
SELECT department, terminations, active, round(100.0 * terminations / active, 1)::DECIMAL(8,1) AS turnover_rate
FROM agg WHERE active > 0
