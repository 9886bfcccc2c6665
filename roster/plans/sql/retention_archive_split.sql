-- Every employee and transaction row labelled by the seven-year retention rule.
SELECT 'employees' AS source_table, employee_id AS record_id,
       coalesce(upper(trim(worker_status)) = 'TERMINATED' AND termination_date <= DATE '2018-12-31', false) AS archive
FROM employees
UNION ALL
SELECT 'employee_transactions', transaction_id, coalesce(effective_date <= DATE '2018-12-31', false) FROM employee_transactions
