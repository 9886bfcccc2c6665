-- Flat location names matched to location ids by trimmed, case-blind name.
SELECT v.location,
       (SELECT min(l.location_id) FROM locations l
        WHERE l.dt = DATE '2025-12-31' AND upper(trim(l.location_name)) = upper(trim(v.location))) AS location_id,
       v.employees
FROM (SELECT location, count(DISTINCT employee_id) AS employees FROM employees GROUP BY location) v
