-- Hires per month in 2025, any status.
SELECT date_trunc('month', hire_date)::DATE AS month, count(DISTINCT employee_id) AS hires
FROM employees WHERE hire_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1
