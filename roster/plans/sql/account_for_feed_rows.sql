-- Stored rows of each feed and month by what became of them. Received rows are
-- counted on the tables themselves, so the accounts balance only if no row is lost.
WITH txn AS (
    SELECT 'job' AS feed, 'INT095E' AS code, transaction_wid AS wid, employee_id AS worker, transaction_effective_date AS d,
        transaction_entry_date AS entered, sequence_number AS seq, '' AS kind, '' AS raw_kind
    FROM (SELECT DISTINCT * FROM worker_job)
    UNION ALL
    SELECT 'organization', 'INT096', transaction_wid, employee_id, transaction_effective_date, transaction_entry_date,
        sequence_number,
        CASE WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') IN ('costcenter', 'costcentre') THEN 'Cost Center'
            WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') = 'company' THEN 'Company'
            WHEN regexp_replace(lower(organization_type), '[ _]', '', 'g') LIKE 'supervisory%' THEN 'Supervisory'
            ELSE 'Other' END,
        organization_type FROM (SELECT DISTINCT * FROM worker_organization)
    UNION ALL
    SELECT 'pay', 'INT098', transaction_wid, employee_id, transaction_effective_date, transaction_entry_moment, 0, '', ''
    FROM (SELECT DISTINCT * FROM worker_compensation)
), marked AS (
    SELECT *, EXISTS (SELECT 1 FROM rescinds r WHERE r.workday_id = wid AND upper(trim(r.idp_table)) = code) AS gone FROM txn
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, worker, d, kind, gone ORDER BY entered DESC, seq, wid) AS place FROM marked
), header AS (
    SELECT DISTINCT source_file_name AS file, string_split(regexp_replace(lower(line), '[-/ ]', '_', 'g'), '|') AS names
    FROM feed_lines WHERE line_number = 1
), split AS (
    SELECT DISTINCT l.dt, l.source_file_name AS file, l.line_number AS n, names,
        list_transform(regexp_extract_all('|' || line, '\|((?:[^|"]|"[^"]*"?)*)', 1), lambda x: nullif(rtrim(trim(rtrim(x), '"')), '')) AS fields
    FROM feed_lines l JOIN header h ON h.file = l.source_file_name WHERE line_number > 1
), parsed AS (
    SELECT dt, file, n, len(fields) = len(names) AS complete, fields[list_position(names, 'position_id')] AS id,
        fields[list_position(names, 'effective_date')] AS day
    FROM split
), judged AS (
    SELECT dt, file, n, id, coalesce(complete AND id IS NOT NULL AND (day IS NULL
        OR (regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL)
        OR (regexp_full_match(day, '\d{2}/\d{2}/\d{4}') AND try_strptime(day, '%m/%d/%Y') IS NOT NULL)
        OR (regexp_full_match(day, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(day, '%Y-%m-%d %H:%M:%S') IS NOT NULL)), false) AS good
    FROM parsed
), fates AS (
    SELECT feed, date_trunc('month', d)::DATE AS month,
        CASE WHEN gone THEN 'rescinded' WHEN place = 1 THEN 'loaded' ELSE 'superseded' END AS fate FROM ranked
    UNION ALL
    SELECT 'position', date_trunc('month', dt)::DATE, CASE WHEN NOT good THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY dt, id, good ORDER BY n DESC, file DESC) = 1 THEN 'loaded' ELSE 'superseded' END FROM judged
), stored AS (
    SELECT 'job' AS feed, transaction_effective_date AS d FROM worker_job
    UNION ALL SELECT 'organization', transaction_effective_date FROM worker_organization
    UNION ALL SELECT 'pay', transaction_effective_date FROM worker_compensation
    UNION ALL SELECT 'position', dt FROM feed_lines WHERE line_number > 1
), received AS (
    SELECT feed, date_trunc('month', d)::DATE AS month, count(*) AS received FROM stored GROUP BY ALL
), told AS (
    SELECT feed, month, count(*) AS n, count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'rescinded') AS rescinded,
        count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'loaded') AS loaded
    FROM fates GROUP BY ALL
)
SELECT r.feed, r.month, received, received - n AS copies, rejected, rescinded, superseded, loaded
FROM received r JOIN told t ON r.feed = t.feed AND r.month IS NOT DISTINCT FROM t.month
