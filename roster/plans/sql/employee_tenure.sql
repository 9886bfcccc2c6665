-- Stored and year-boundary tenure per employee at 2025-12-31.
WITH e AS (SELECT DISTINCT * FROM employees), d AS (
    SELECT employee_id, original_hire_date,
        CASE WHEN upper(trim(worker_status)) = 'TERMINATED' AND termination_date IS NOT NULL
             THEN termination_date ELSE DATE '2025-12-31' END AS end_date
    FROM e
)
SELECT employee_id, original_hire_date,
       (end_date - original_hire_date)::INT AS tenure_days,
       trunc((end_date - original_hire_date) / 365)::INT AS tenure_years_floor,
       (year(end_date) - year(original_hire_date))::INT AS tenure_year_boundaries
FROM d
