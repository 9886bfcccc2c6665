-- Orphans, cycles and chains over 15 steps, by unbounded recursive walks.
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
), d AS (SELECT DISTINCT department_id AS node, parent_dept_id AS parent FROM departments WHERE dt = DATE '2025-12-31'),
dwalk(start, node, steps, path, cyc) AS (
    SELECT node, node, 0, [node], false FROM d
    UNION ALL
    SELECT w.start, p.node, w.steps + 1, list_append(w.path, p.node), list_contains(w.path, p.node)
    FROM dwalk w JOIN d c ON c.node = w.node JOIN d p ON p.node = c.parent
    WHERE NOT w.cyc
), dsum AS (SELECT start, max(CASE WHEN NOT cyc THEN steps END) AS steps, bool_or(cyc) AS cyc FROM dwalk GROUP BY start),
m AS (SELECT employee_id AS node, manager_id AS parent FROM cur),
mwalk(start, node, steps, path, cyc, has_row) AS (
    SELECT node, node, 0, [node], false, true FROM m
    UNION ALL
    SELECT w.start, c.parent, w.steps + 1, list_append(w.path, c.parent), list_contains(w.path, c.parent),
        EXISTS (SELECT 1 FROM m x WHERE x.node = c.parent)
    FROM mwalk w JOIN m c ON c.node = w.node
    WHERE NOT w.cyc AND w.has_row AND c.parent IS NOT NULL
), msum AS (SELECT start, max(CASE WHEN NOT cyc THEN steps END) AS steps, bool_or(cyc) AS cyc FROM mwalk GROUP BY start)
SELECT 'department' AS hierarchy, node AS node_id, 'orphan' AS defect FROM d WHERE parent IS NOT NULL AND parent NOT IN (SELECT node FROM d)
UNION ALL SELECT 'department', start, 'cycle' FROM dsum WHERE cyc
UNION ALL SELECT 'department', start, 'too_deep' FROM dsum WHERE NOT cyc AND steps > 15
UNION ALL SELECT 'manager', node, 'orphan' FROM m WHERE parent IS NOT NULL AND parent NOT IN (SELECT node FROM m)
UNION ALL SELECT 'manager', start, 'cycle' FROM msum WHERE cyc
UNION ALL SELECT 'manager', start, 'too_deep' FROM msum WHERE NOT cyc AND steps > 15
