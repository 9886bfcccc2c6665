-- 2025 merit raises by percent band.
WITH m AS (
    SELECT base_change_percent AS p,
        CASE WHEN base_change_percent < 2 THEN 1 WHEN base_change_percent < 3 THEN 2
             WHEN base_change_percent < 4 THEN 3 WHEN base_change_percent < 5 THEN 4 ELSE 5 END AS band_order
    FROM employee_transactions
    WHERE transaction_group = 'compensation_change' AND transaction_type = 'Merit Increase'
      AND effective_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND base_change_percent IS NOT NULL
)
SELECT band_order::INT AS band_order,
    ['<2%', '2-3%', '3-4%', '4-5%', '5%+'][band_order] AS band,
    count(*) AS raises, round(avg(p), 2)::DECIMAL(8,2) AS avg_percent
FROM m GROUP BY band_order
