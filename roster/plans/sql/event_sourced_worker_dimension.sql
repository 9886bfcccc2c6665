-- Worker location, department and manager versions from dated movement transactions.
WITH day AS (
    SELECT * FROM (
        SELECT employee_id, effective_date, transaction_id, new_location, new_department, new_manager_id,
               row_number() OVER (PARTITION BY employee_id, effective_date ORDER BY transaction_id DESC) AS rn
        FROM employee_transactions WHERE transaction_group = 'worker_movement') WHERE rn = 1
), marked AS (
    SELECT *, lag(new_location) OVER w AS pl, lag(new_department) OVER w AS pd, lag(new_manager_id) OVER w AS pm,
           lag(effective_date) OVER w AS pe
    FROM day WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date)
), v AS (
    SELECT * FROM marked
    WHERE pe IS NULL OR NOT (new_location IS NOT DISTINCT FROM pl AND new_department IS NOT DISTINCT FROM pd
                             AND new_manager_id IS NOT DISTINCT FROM pm)
)
SELECT employee_id, effective_date AS valid_from,
       coalesce(lead(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date) - 1, DATE '9999-12-31') AS valid_to,
       lead(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date) IS NULL AS is_current,
       new_location AS location, new_department AS department, new_manager_id AS manager_id, transaction_id AS source_id
FROM v
