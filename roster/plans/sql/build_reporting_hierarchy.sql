-- Worker and manager-ancestor pairs with flags, by a recursive walk.
WITH RECURSIVE job_r AS (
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
), cur AS (
    SELECT w.employee_id, w.manager_id FROM job_win w
    WHERE w.transaction_effective_date = (SELECT max(x.transaction_effective_date) FROM job_win x
        WHERE x.employee_id = w.employee_id AND x.transaction_effective_date <= DATE '2025-12-31')
), walk(employee_id, node, lvl, path) AS (
    SELECT c.employee_id, c.manager_id, 1, [c.employee_id, c.manager_id] FROM cur c
    WHERE c.manager_id IS NOT NULL AND c.manager_id <> c.employee_id
    UNION ALL
    SELECT w.employee_id, m.manager_id, w.lvl + 1, list_append(w.path, m.manager_id)
    FROM walk w JOIN cur m ON m.employee_id = w.node
    WHERE w.lvl < 15 AND m.manager_id IS NOT NULL AND NOT list_contains(w.path, m.manager_id)
)
SELECT w.employee_id, w.node AS ancestor_id, w.lvl::INT AS distance, w.lvl = 1 AS is_direct, w.lvl > 1 AS is_indirect,
    coalesce((SELECT c.manager_id IS NULL FROM cur c WHERE c.employee_id = w.node), true) AS is_top,
    NOT EXISTS (SELECT 1 FROM cur c WHERE c.manager_id = w.employee_id) AS is_bottom
FROM walk w
