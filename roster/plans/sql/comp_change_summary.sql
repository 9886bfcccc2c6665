-- Count, average percent change and total increase per compensation transaction type.
SELECT transaction_type, count(*) AS changes,
       round(avg(base_change_percent), 2)::DECIMAL(8,2) AS avg_change_percent,
       sum(CASE WHEN new_base_salary IS NOT NULL AND prior_base_salary IS NOT NULL
                THEN new_base_salary - prior_base_salary END)::DECIMAL(25,2) AS total_increase
FROM employee_transactions
WHERE transaction_group = 'compensation_change'
GROUP BY transaction_type
