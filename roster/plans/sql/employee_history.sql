-- Job and pay changes per employee, numbered in date order.
SELECT t.employee_id,
       row_number() OVER (PARTITION BY t.employee_id ORDER BY t.effective_date, t.transaction_id)::INT AS seq,
       t.transaction_id, e.first_name || ' ' || e.last_name AS full_name, t.effective_date,
       CASE WHEN t.transaction_group = 'job_movement' THEN 'job' ELSE 'pay' END AS change_kind,
       t.transaction_type, t.prior_job_profile, t.new_job_profile, t.prior_base_salary, t.new_base_salary
FROM employee_transactions t JOIN (SELECT DISTINCT employee_id, first_name, last_name FROM employees) e ON e.employee_id = t.employee_id
WHERE t.transaction_group IN ('job_movement', 'compensation_change')
