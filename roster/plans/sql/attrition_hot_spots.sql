-- Leavers and worker months over all 16 groupings of company, location, job family and grade.
WITH fact AS MATERIALIZED ({{build_headcount_fact}}),
status AS MATERIALIZED ({{build_worker_status_dimension}}),
families AS (
    SELECT DISTINCT ON (job_profile_id) job_profile_id, job_family FROM job_profiles WHERE dt = (SELECT max(dt) FROM job_profiles)
), months AS (
    SELECT f.*, families.job_family, last_day(f.snapshot_date + 1) AS after
    FROM fact f LEFT JOIN families USING (job_profile_id) WHERE f.snapshot_date BETWEEN DATE '2024-12-31' AND DATE '2025-11-30'
), told AS (
    SELECT m.*, NOT EXISTS (SELECT 1 FROM fact n WHERE n.employee_id = m.employee_id AND n.snapshot_date = m.after) AS gone,
        EXISTS (SELECT 1 FROM status d WHERE d.employee_id = m.employee_id AND m.after BETWEEN d.effective_from AND d.effective_to
            AND upper(trim(d.primary_termination_category)) = 'VOLUNTARY') AS chosen
    FROM months m
), total AS (SELECT count(*) AS n, count(*) FILTER (gone) AS leavers FROM told)
SELECT concat_ws('|', CASE WHEN grouping(company_id) = 0 THEN 'company_id' END, CASE WHEN grouping(location) = 0 THEN 'location' END,
        CASE WHEN grouping(job_family) = 0 THEN 'job_family' END,
        CASE WHEN grouping(compensation_grade_proposed) = 0 THEN 'compensation_grade_proposed' END) AS grouping,
    company_id, location, job_family, compensation_grade_proposed,
    count(*) AS worker_months, count(*) FILTER (gone) AS leavers, count(*) FILTER (gone AND chosen) AS voluntary_leavers,
    1200.0 * count(*) FILTER (gone) / count(*) AS annual_rate,
    count(*) * (SELECT leavers::DOUBLE / n FROM total) AS expected_leavers
FROM told GROUP BY CUBE (company_id, location, job_family, compensation_grade_proposed)
HAVING count(*) > 0
