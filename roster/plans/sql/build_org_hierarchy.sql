-- Department closure by a recursive walk up parents: at most 15 steps, stopping at
-- NULL or missing parents and before revisiting a node on the path.
WITH RECURSIVE d AS (
    SELECT DISTINCT department_id, parent_dept_id FROM departments WHERE dt = DATE '2025-12-31'
), walk(department_id, ancestor_id, levels_from_parent, path) AS (
    SELECT department_id, department_id, 0, [department_id] FROM d
    UNION ALL
    SELECT w.department_id, p.department_id, w.levels_from_parent + 1, list_append(w.path, p.department_id)
    FROM walk w JOIN d c ON c.department_id = w.ancestor_id JOIN d p ON p.department_id = c.parent_dept_id
    WHERE w.levels_from_parent < 15 AND NOT list_contains(w.path, p.department_id)
)
SELECT w.department_id, w.ancestor_id, w.levels_from_parent::INT AS levels_from_parent,
       (SELECT parent_dept_id IS NULL FROM d WHERE d.department_id = w.ancestor_id) AS is_top,
       NOT EXISTS (SELECT 1 FROM d WHERE d.parent_dept_id = w.department_id) AS is_bottom
FROM walk w
