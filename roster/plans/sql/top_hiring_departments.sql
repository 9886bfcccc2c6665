-- Top 20 business unit and department pairs by active 2025 hires.
SELECT row_number() OVER (ORDER BY hires DESC, business_unit ASC NULLS LAST, department ASC NULLS LAST)::INT AS rank,
       business_unit, department, hires
FROM (
    SELECT business_unit, department, count(DISTINCT employee_id) AS hires
    FROM employees
    WHERE upper(trim(worker_status)) = 'ACTIVE' AND hire_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY business_unit, department)
QUALIFY rank <= 20
