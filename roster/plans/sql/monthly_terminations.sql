-- Terminations per month and business unit in 2025.
SELECT date_trunc('month', termination_date)::DATE AS month, business_unit, count(DISTINCT employee_id) AS terminations
FROM employees
WHERE upper(trim(worker_status)) = 'TERMINATED' AND termination_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
