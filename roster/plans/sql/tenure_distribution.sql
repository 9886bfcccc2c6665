-- Active employees and share by tenure band.
WITH a AS (SELECT DISTINCT * FROM employees WHERE upper(trim(worker_status)) = 'ACTIVE'),
b AS (
    SELECT CASE WHEN years_of_service IS NULL THEN 7 WHEN years_of_service < 1 THEN 1 WHEN years_of_service < 3 THEN 2
                WHEN years_of_service < 5 THEN 3 WHEN years_of_service < 10 THEN 4 WHEN years_of_service < 15 THEN 5 ELSE 6 END AS band_order
    FROM a)
SELECT band_order::INT AS band_order, ['<1', '1-3', '3-5', '5-10', '10-15', '15+', 'Unknown'][band_order] AS band,
       count(*) AS employees, round(100.0 * count(*) / (SELECT count(*) FROM a), 2)::DECIMAL(5,2) AS percent
FROM b GROUP BY band_order
