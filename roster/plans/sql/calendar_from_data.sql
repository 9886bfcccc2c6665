-- Feed dates missing from the 2016-2025 calendar.
WITH dates AS (
    SELECT transaction_effective_date AS d FROM worker_job UNION SELECT hire_date FROM worker_job
    UNION SELECT original_hire_date FROM worker_job UNION SELECT termination_date FROM worker_job
    UNION SELECT transaction_effective_date FROM worker_compensation UNION SELECT transaction_effective_date FROM worker_organization
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, month(d)::INT AS month_number,
    (year(d) + CASE WHEN month(d) >= 11 THEN 1 ELSE 0 END)::INT AS fiscal_year
FROM dates WHERE d IS NOT NULL AND d NOT BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
