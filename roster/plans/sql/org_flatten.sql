-- Each department's path from the top in fifteen level columns, by a recursive walk.
WITH RECURSIVE d AS (
    SELECT DISTINCT department_id, parent_dept_id FROM departments WHERE dt = DATE '2025-12-31'
), walk(department_id, node, lvl, path) AS (
    SELECT department_id, department_id, 0, [department_id] FROM d
    UNION ALL
    SELECT w.department_id, p.department_id, w.lvl + 1, list_append(w.path, p.department_id)
    FROM walk w JOIN d c ON c.department_id = w.node JOIN d p ON p.department_id = c.parent_dept_id
    WHERE w.lvl < 15 AND NOT list_contains(w.path, p.department_id)
), full_path AS (
    SELECT department_id, list_reverse(arg_max(path, lvl)) AS p FROM walk GROUP BY department_id
), cut AS (
    SELECT department_id, CASE WHEN len(p) > 15 THEN p[len(p) - 14:] ELSE p END AS p FROM full_path
)
SELECT c.department_id, len(c.p)::INT AS depth,
    c.p[1] AS level_1_id,
    c.p[2] AS level_2_id,
    c.p[3] AS level_3_id,
    c.p[4] AS level_4_id,
    c.p[5] AS level_5_id,
    c.p[6] AS level_6_id,
    c.p[7] AS level_7_id,
    c.p[8] AS level_8_id,
    c.p[9] AS level_9_id,
    c.p[10] AS level_10_id,
    c.p[11] AS level_11_id,
    c.p[12] AS level_12_id,
    c.p[13] AS level_13_id,
    c.p[14] AS level_14_id,
    c.p[15] AS level_15_id,
    (SELECT string_agg(x.department_id, '|' ORDER BY x.department_id) FROM d x WHERE x.parent_dept_id = c.department_id) AS child_ids
FROM cut c
