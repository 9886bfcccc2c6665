-- Total pay and the latest compensation change per employee.
WITH e AS (SELECT DISTINCT * FROM employees),
c AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, transaction_id DESC) AS rn
        FROM employee_transactions t WHERE transaction_group = 'compensation_change') WHERE rn = 1)
SELECT e.employee_id,
       (coalesce(base_salary, 0) + coalesce(bonus_target_amount, 0) + coalesce(annual_equity_grant, 0))::DECIMAL(17,2) AS total_pay,
       (coalesce(base_salary, 0) + coalesce(bonus_target_amount, 0) + coalesce(annual_equity_grant, 0)) <> total_compensation AS total_mismatch,
       (c.new_base_salary - c.prior_base_salary)::DECIMAL(16,2) AS change_amount,
       CASE WHEN c.prior_base_salary <> 0 THEN round(100.0 * (c.new_base_salary - c.prior_base_salary) / c.prior_base_salary, 2) END::DECIMAL(10,2) AS change_percent,
       c.compa_ratio_new AS compa_ratio
FROM e LEFT JOIN c ON c.employee_id = e.employee_id
