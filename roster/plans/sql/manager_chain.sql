-- Manager chains by a recursive walk over the job rows in force on 2025-12-31:
-- at most 15 levels, stopping at a NULL manager, after a manager with no row, and
-- before an id already in the chain or the worker itself.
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
), prof AS (
    SELECT DISTINCT p.worker_id, p.preferred_full_name FROM worker_profile p
    WHERE p.last_updated = (SELECT max(q.last_updated) FROM worker_profile q WHERE q.worker_id = p.worker_id)
), walk(employee_id, node, lvl, path) AS (
    SELECT c.employee_id, c.manager_id, 1, [c.employee_id, c.manager_id] FROM cur c
    WHERE c.manager_id IS NOT NULL AND c.manager_id <> c.employee_id
    UNION ALL
    SELECT w.employee_id, m.manager_id, w.lvl + 1, list_append(w.path, m.manager_id)
    FROM walk w JOIN cur m ON m.employee_id = w.node
    WHERE w.lvl < 15 AND m.manager_id IS NOT NULL AND NOT list_contains(w.path, m.manager_id)
), levels AS (
    SELECT employee_id, max(lvl) AS depth, max(CASE WHEN lvl = 1 THEN node END) AS l1, max(CASE WHEN lvl = 2 THEN node END) AS l2, max(CASE WHEN lvl = 3 THEN node END) AS l3, max(CASE WHEN lvl = 4 THEN node END) AS l4, max(CASE WHEN lvl = 5 THEN node END) AS l5, max(CASE WHEN lvl = 6 THEN node END) AS l6, max(CASE WHEN lvl = 7 THEN node END) AS l7, max(CASE WHEN lvl = 8 THEN node END) AS l8, max(CASE WHEN lvl = 9 THEN node END) AS l9, max(CASE WHEN lvl = 10 THEN node END) AS l10, max(CASE WHEN lvl = 11 THEN node END) AS l11, max(CASE WHEN lvl = 12 THEN node END) AS l12, max(CASE WHEN lvl = 13 THEN node END) AS l13, max(CASE WHEN lvl = 14 THEN node END) AS l14, max(CASE WHEN lvl = 15 THEN node END) AS l15
    FROM walk GROUP BY employee_id
)
SELECT c.employee_id, coalesce(l.depth, 0)::INT AS chain_depth, l.l1 AS level_1_manager_id,
    (SELECT p.preferred_full_name FROM prof p WHERE p.worker_id = l.l1) AS level_1_manager_name,
    l.l2 AS level_2_manager_id, l.l3 AS level_3_manager_id, l.l4 AS level_4_manager_id, l.l5 AS level_5_manager_id, l.l6 AS level_6_manager_id, l.l7 AS level_7_manager_id, l.l8 AS level_8_manager_id, l.l9 AS level_9_manager_id, l.l10 AS level_10_manager_id, l.l11 AS level_11_manager_id, l.l12 AS level_12_manager_id, l.l13 AS level_13_manager_id, l.l14 AS level_14_manager_id, l.l15 AS level_15_manager_id
FROM cur c LEFT JOIN levels l ON l.employee_id = c.employee_id
