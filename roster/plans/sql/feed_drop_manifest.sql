-- Expected position drops for 2025-12-29 to 2025-12-31 with file and data-line counts.
WITH exp AS (SELECT d::DATE AS dt, 'INT6032' AS feed_code FROM range(DATE '2025-12-29', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
m AS (
    SELECT e.dt, e.feed_code, f.source_file_name, f.line_number
    FROM exp e JOIN feed_lines f ON f.source_file_name LIKE 'dt=' || strftime(e.dt, '%Y-%m-%d') || '/' || e.feed_code || '\_%' ESCAPE '\'
)
SELECT e.dt, e.feed_code, count(DISTINCT m.source_file_name) > 0 AS present, count(DISTINCT m.source_file_name) AS file_count,
    count(m.line_number) FILTER (WHERE m.line_number > 1) AS data_lines
FROM exp e LEFT JOIN m ON m.dt = e.dt AND m.feed_code = e.feed_code
GROUP BY e.dt, e.feed_code
