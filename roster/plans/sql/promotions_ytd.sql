-- 2025 promotions with the employee's name and department.
SELECT t.transaction_id, t.employee_id, e.first_name || ' ' || e.last_name AS full_name, e.department, t.effective_date,
       t.prior_job_profile, t.new_job_profile, t.prior_job_level, t.new_job_level
FROM employee_transactions t JOIN (SELECT DISTINCT * FROM employees) e ON e.employee_id = t.employee_id
WHERE t.transaction_group = 'job_movement' AND t.transaction_type = 'Promotion'
  AND t.effective_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
