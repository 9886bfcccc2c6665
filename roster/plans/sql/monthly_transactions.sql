-- Monthly transfers and promotions in 2025.
SELECT date_trunc('month', effective_date)::DATE AS month, transaction_type, count(transaction_id) AS transactions
FROM employee_transactions
WHERE transaction_type IN ('Transfer', 'Promotion') AND effective_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
