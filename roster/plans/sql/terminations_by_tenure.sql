-- 2025 leavers by tenure band at termination.
WITH l AS (
    SELECT DISTINCT employee_id, (termination_date - original_hire_date) / 365.0 AS years
    FROM employees
    WHERE upper(trim(worker_status)) = 'TERMINATED' AND termination_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT CASE WHEN years < 1 THEN 1 WHEN years < 2 THEN 2 WHEN years < 5 THEN 3 ELSE 4 END::INT AS band_order,
       CASE WHEN years < 1 THEN '<1 year' WHEN years < 2 THEN '1-2 years' WHEN years < 5 THEN '2-5 years' ELSE '5+ years' END AS band,
       count(DISTINCT employee_id) AS leavers
FROM l GROUP BY 1, 2
