-- Joiners, leavers and moves between month-ends, by a full join of each month-end with the next.
WITH fact AS MATERIALIZED ({{build_headcount_fact}}),
status AS MATERIALIZED ({{build_worker_status_dimension}}),
placed AS (
    SELECT snapshot_date AS s, employee_id AS e, 'company' AS report, coalesce(company_id, 'Unknown') AS g FROM fact
    UNION ALL SELECT snapshot_date, employee_id, 'department', coalesce(supervisory_organization, 'Unknown') FROM fact
    UNION ALL SELECT snapshot_date, employee_id, 'location', coalesce(location, 'Unknown') FROM fact
    UNION ALL SELECT snapshot_date, employee_id, 'total', 'All' FROM fact
), pairs AS (
    SELECT coalesce(n.report, b.report) AS report, coalesce(n.s, last_day(b.s + 1)) AS s, coalesce(n.e, b.e) AS e, b.g AS old, n.g AS new
    FROM placed b FULL JOIN placed n ON n.report = b.report AND n.e = b.e AND n.s = last_day(b.s + 1)
), told AS (
    SELECT p.*, new IS NULL AND EXISTS (SELECT 1 FROM status d WHERE d.employee_id = p.e AND p.s BETWEEN d.effective_from AND d.effective_to
        AND upper(trim(d.primary_termination_category)) = 'VOLUNTARY') AS chosen
    FROM pairs p WHERE p.s BETWEEN DATE '2024-02-29' AND DATE '2025-12-31'
), sides AS (
    SELECT report, s, old AS g, 1 AS opening, 0 AS joiners, 0 AS moved_in, (new IS NULL)::INT AS leavers, chosen::INT AS voluntary,
        coalesce(new <> old, false)::INT AS moved_out, 0 AS closing FROM told WHERE old IS NOT NULL
    UNION ALL
    SELECT report, s, new, 0, (old IS NULL)::INT, coalesce(new <> old, false)::INT, 0, 0, 0, 1 FROM told WHERE new IS NOT NULL
)
SELECT report, s AS snapshot_date, g AS group_id, sum(opening) AS opening, sum(joiners) AS joiners, sum(moved_in) AS moved_in,
    sum(leavers) AS leavers, sum(voluntary) AS voluntary_leavers, sum(moved_out) AS moved_out, sum(closing) AS closing
FROM sides GROUP BY ALL
