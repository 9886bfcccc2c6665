-- Headcount rows whose job profile, location or department has no version valid on the snapshot date.
WITH job_r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT095E' GROUP BY workday_id
), job_live AS (
    SELECT DISTINCT j.* FROM worker_job j WHERE NOT EXISTS (SELECT 1 FROM job_r r WHERE r.workday_id = j.transaction_wid)
), job_win AS (
    SELECT * FROM (
        SELECT l.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date
            ORDER BY transaction_entry_date DESC, sequence_number, transaction_wid) AS rn
        FROM job_live l) WHERE rn = 1
), pay_r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT098' GROUP BY workday_id
), pay_win AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date
            ORDER BY transaction_entry_moment DESC, transaction_wid) AS rn
        FROM (SELECT DISTINCT * FROM worker_compensation) c
        WHERE NOT EXISTS (SELECT 1 FROM pay_r r WHERE r.workday_id = c.transaction_wid)) WHERE rn = 1
), org_r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT096' GROUP BY workday_id
), org_typed AS (
    SELECT o.*, CASE
        WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') IN ('costcenter', 'costcentre') THEN 'Cost Center'
        WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') = 'company' THEN 'Company'
        WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') LIKE 'supervisory%' THEN 'Supervisory'
        ELSE 'Other' END AS org_type
    FROM (SELECT DISTINCT * FROM worker_organization) o
    WHERE NOT EXISTS (SELECT 1 FROM org_r r WHERE r.workday_id = o.transaction_wid)
), org_win AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date, org_type
            ORDER BY transaction_entry_date DESC, sequence_number, transaction_wid) AS rn
        FROM org_typed o) WHERE rn = 1
), months AS (
    SELECT last_day(DATE '2024-01-01' + to_months(m::INT)) AS s FROM range(0, 24) t(m)
), keyed AS (
    SELECT m.s, e.employee_id,
        (SELECT max(x.transaction_effective_date) FROM job_win x WHERE x.employee_id = e.employee_id AND x.transaction_effective_date <= m.s) AS jd,
        (SELECT max(x.transaction_effective_date) FROM pay_win x WHERE x.employee_id = e.employee_id AND x.transaction_effective_date <= m.s) AS pd,
        (SELECT max(x.transaction_effective_date) FROM org_win x WHERE x.employee_id = e.employee_id AND x.org_type = 'Company' AND x.transaction_effective_date <= m.s) AS cod
    FROM months m CROSS JOIN (SELECT DISTINCT employee_id FROM job_win) e
), rows_at AS (
    SELECT k.s, k.employee_id, CASE upper(trim(j.worker_status))
        WHEN 'ACTIVE' THEN 'A'
        WHEN 'ON LEAVE' THEN 'L'
        WHEN 'TERMINATED' THEN CASE
            WHEN k.s <= j.pay_through_date AND j.termination_date < j.pay_through_date THEN 'U'
            WHEN coalesce(j.retired, false) THEN 'R'
            WHEN upper(trim(j.primary_termination_reason)) = 'TER-DEA' THEN 'D'
            ELSE 'T' END
        ELSE '' END AS status_code,
        j.job_profile_id, j.supervisory_organization, j.location,
        co.organization_id AS company_id, p.compensation_grade_proposed, p.base_pay_proposed_amount
    FROM keyed k
    JOIN job_win j ON j.employee_id = k.employee_id AND j.transaction_effective_date = k.jd
    LEFT JOIN pay_win p ON p.employee_id = k.employee_id AND p.transaction_effective_date = k.pd
    LEFT JOIN org_win co ON co.employee_id = k.employee_id AND co.org_type = 'Company' AND co.transaction_effective_date = k.cod
), hc AS (
SELECT s AS snapshot_date, employee_id, status_code, CASE WHEN status_code = 'A' THEN 1 ELSE 0 END AS headcount,
    job_profile_id, supervisory_organization, location, company_id, compensation_grade_proposed, base_pay_proposed_amount
FROM rows_at WHERE status_code IN ('A', 'L')
), d_jp AS (SELECT DISTINCT * FROM job_profiles WHERE job_profile_id IS NOT NULL),
drops_jp AS (SELECT dt, row_number() OVER (ORDER BY dt) AS i FROM (SELECT DISTINCT dt FROM job_profiles)),
rows_jp AS (SELECT d_jp.*, drops_jp.i, md5(concat_ws('|', coalesce(job_profile_name::VARCHAR, '<n>'), coalesce(job_title::VARCHAR, '<n>'), coalesce(job_family::VARCHAR, '<n>'), coalesce(job_family_name::VARCHAR, '<n>'), coalesce(job_category_code::VARCHAR, '<n>'), coalesce(compensation_grade::VARCHAR, '<n>'), coalesce(management_level_code::VARCHAR, '<n>'), coalesce(job_matrix::VARCHAR, '<n>'), coalesce(inactive_flag::VARCHAR, '<n>'), coalesce(is_manager::VARCHAR, '<n>'), coalesce(is_people_manager::VARCHAR, '<n>'))) AS h FROM d_jp JOIN drops_jp USING (dt)),
starts_jp AS (
    SELECT r.* FROM rows_jp r
    WHERE NOT EXISTS (SELECT 1 FROM rows_jp p WHERE p.job_profile_id = r.job_profile_id AND p.i = r.i - 1 AND p.h = r.h)
), ends_jp AS (
    SELECT s.*, (SELECT min(e.i) FROM drops_jp e WHERE e.i > s.i AND NOT EXISTS (
        SELECT 1 FROM rows_jp x WHERE x.job_profile_id = s.job_profile_id AND x.i = e.i AND x.h = s.h)) AS end_i
    FROM starts_jp s
), v_jp AS (
SELECT e.job_profile_id, CASE WHEN e.i = 1 THEN DATE '1900-01-01' ELSE e.dt END AS valid_from,
    coalesce((SELECT x.dt FROM drops_jp x WHERE x.i = e.end_i) - 1, DATE '9999-12-31') AS valid_to,
    e.end_i IS NULL AS is_current, e.job_profile_name AS job_profile_name, e.job_title AS job_title, e.compensation_grade AS compensation_grade, e.management_level_code AS management_level_code, e.job_matrix AS job_matrix, e.job_family AS job_family
FROM ends_jp e
), d_loc AS (SELECT DISTINCT * FROM locations WHERE location_id IS NOT NULL),
drops_loc AS (SELECT dt, row_number() OVER (ORDER BY dt) AS i FROM (SELECT DISTINCT dt FROM locations)),
rows_loc AS (SELECT d_loc.*, drops_loc.i, md5(concat_ws('|', coalesce(location_wid::VARCHAR, '<n>'), coalesce(location_name::VARCHAR, '<n>'), coalesce(location_type::VARCHAR, '<n>'), coalesce(city::VARCHAR, '<n>'), coalesce(region_name::VARCHAR, '<n>'), coalesce(country::VARCHAR, '<n>'), coalesce(country_name::VARCHAR, '<n>'), coalesce(time_zone::VARCHAR, '<n>'), coalesce(inactive::VARCHAR, '<n>'), coalesce(latitude::VARCHAR, '<n>'), coalesce(longitude::VARCHAR, '<n>'))) AS h FROM d_loc JOIN drops_loc USING (dt)),
starts_loc AS (
    SELECT r.* FROM rows_loc r
    WHERE NOT EXISTS (SELECT 1 FROM rows_loc p WHERE p.location_id = r.location_id AND p.i = r.i - 1 AND p.h = r.h)
), ends_loc AS (
    SELECT s.*, (SELECT min(e.i) FROM drops_loc e WHERE e.i > s.i AND NOT EXISTS (
        SELECT 1 FROM rows_loc x WHERE x.location_id = s.location_id AND x.i = e.i AND x.h = s.h)) AS end_i
    FROM starts_loc s
), v_loc AS (
SELECT e.location_id, CASE WHEN e.i = 1 THEN DATE '1900-01-01' ELSE e.dt END AS valid_from,
    coalesce((SELECT x.dt FROM drops_loc x WHERE x.i = e.end_i) - 1, DATE '9999-12-31') AS valid_to,
    e.end_i IS NULL AS is_current, e.location_name AS location_name, e.city AS city, e.country AS country, e.inactive AS inactive
FROM ends_loc e
), d_dept AS (SELECT DISTINCT * FROM departments WHERE department_id IS NOT NULL),
drops_dept AS (SELECT dt, row_number() OVER (ORDER BY dt) AS i FROM (SELECT DISTINCT dt FROM departments)),
rows_dept AS (
    SELECT d_dept.*, drops_dept.i, md5(concat_ws('|', coalesce(department_wid, '<n>'), coalesce(department_name, '<n>'),
        coalesce(dept_name_with_manager_name, '<n>'), coalesce(active::VARCHAR, '<n>'), coalesce(parent_dept_id, '<n>'),
        coalesce(owner_ein, '<n>'), coalesce(department_level::VARCHAR, '<n>'), coalesce(primary_location_code, '<n>'),
        coalesce(type, '<n>'), coalesce(subtype, '<n>'))) AS h
    FROM d_dept JOIN drops_dept USING (dt)
), starts_dept AS (
    SELECT r.* FROM rows_dept r
    WHERE NOT EXISTS (SELECT 1 FROM rows_dept p WHERE p.department_id = r.department_id AND p.i = r.i - 1 AND p.h = r.h)
), ends_dept AS (
    SELECT s.*, (SELECT min(e.i) FROM drops_dept e WHERE e.i > s.i AND NOT EXISTS (
        SELECT 1 FROM rows_dept x WHERE x.department_id = s.department_id AND x.i = e.i AND x.h = s.h)) AS end_i
    FROM starts_dept s
), v_dept AS (
SELECT e.department_id,
    CASE WHEN e.i = 1 THEN DATE '1900-01-01' ELSE e.dt END AS valid_from,
    coalesce((SELECT x.dt FROM drops_dept x WHERE x.i = e.end_i) - 1, DATE '9999-12-31') AS valid_to,
    e.end_i IS NULL AS is_current,
    e.department_name, e.parent_dept_id, e.owner_ein, e.active
FROM ends_dept e
),
f AS (
    SELECT hc.*,
        EXISTS (SELECT 1 FROM v_jp v WHERE v.job_profile_id = hc.job_profile_id AND hc.snapshot_date BETWEEN v.valid_from AND v.valid_to) AS jp_ok,
        EXISTS (SELECT 1 FROM v_loc v WHERE v.location_id = hc.location AND hc.snapshot_date BETWEEN v.valid_from AND v.valid_to) AS loc_ok,
        EXISTS (SELECT 1 FROM v_dept v WHERE v.department_id = hc.supervisory_organization AND hc.snapshot_date BETWEEN v.valid_from AND v.valid_to) AS dept_ok
    FROM hc
)
SELECT snapshot_date, employee_id, job_profile_id, location, supervisory_organization,
    concat_ws('|', CASE WHEN NOT jp_ok THEN 'job_profile' END, CASE WHEN NOT loc_ok THEN 'location' END,
              CASE WHEN NOT dept_ok THEN 'department' END) AS failed_lookups
FROM f WHERE NOT (jp_ok AND loc_ok AND dept_ok)
