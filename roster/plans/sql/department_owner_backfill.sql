-- Department owners from the feed, else from the manager on the latest active winning job row.
WITH job_r AS (
    SELECT workday_id FROM rescinds WHERE upper(trim(idp_table)) = 'INT095E' GROUP BY workday_id
), job_win AS (
    SELECT * FROM (
        SELECT l.*, row_number() OVER (PARTITION BY employee_id, transaction_effective_date
            ORDER BY transaction_entry_date DESC, sequence_number, transaction_wid) AS rn
        FROM (SELECT DISTINCT j.* FROM worker_job j WHERE NOT EXISTS (SELECT 1 FROM job_r r WHERE r.workday_id = j.transaction_wid)) l)
    WHERE rn = 1
), act AS (
    SELECT * FROM job_win WHERE CASE upper(trim(worker_status)) WHEN 'ACTIVE' THEN 'A' ELSE '' END = 'A'
), pick AS (
    SELECT supervisory_organization, manager_id,
        row_number() OVER (PARTITION BY supervisory_organization ORDER BY transaction_effective_date DESC, employee_id DESC) AS rn
    FROM act
), d AS (SELECT DISTINCT * FROM departments WHERE dt = DATE '2025-12-31'),
prof AS (
    SELECT DISTINCT p.worker_id, p.preferred_full_name FROM worker_profile p
    WHERE p.last_updated = (SELECT max(q.last_updated) FROM worker_profile q WHERE q.worker_id = p.worker_id)
), o AS (
    SELECT d.department_id, trim(d.department_name) AS name, coalesce(d.owner_ein, p.manager_id) AS owner_ein,
        CASE WHEN d.owner_ein IS NOT NULL THEN 'feed' WHEN p.manager_id IS NOT NULL THEN 'backfill' END AS owner_source
    FROM d LEFT JOIN pick p ON p.supervisory_organization = d.department_id AND p.rn = 1
)
SELECT o.department_id, o.owner_ein, o.owner_source,
    CASE WHEN pr.preferred_full_name IS NOT NULL THEN o.name || ' (' || pr.preferred_full_name || ')' ELSE o.name END AS dept_label
FROM o LEFT JOIN prof pr ON pr.worker_id = o.owner_ein
