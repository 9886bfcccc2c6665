-- Allowed employee columns with pay hidden.
SELECT employee_id, first_name, last_name, business_title, department, business_unit, location, country, worker_status, hire_date,
    'RESTRICTED' AS base_salary, 'RESTRICTED' AS bonus_target_amount, 'RESTRICTED' AS annual_equity_grant, 'RESTRICTED' AS total_compensation
FROM employees
