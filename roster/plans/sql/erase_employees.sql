-- Rows before and after deleting employees whose first name starts with 'Ka'.
WITH ids AS (SELECT DISTINCT employee_id FROM employees WHERE first_name LIKE 'Ka%')
SELECT 'employees' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM ids)) AS rows_after,
       count(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM ids)) AS rows_removed
FROM employees
UNION ALL
SELECT 'employee_transactions', count(*),
       count(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM ids)),
       count(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM ids))
FROM employee_transactions
