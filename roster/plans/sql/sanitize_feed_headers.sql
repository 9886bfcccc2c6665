-- Safe, unique column names per file header position.
WITH h AS (
    SELECT source_file_name, unnest(string_split(line, '|')) AS raw_name, generate_subscripts(string_split(line, '|'), 1) AS position
    FROM feed_lines WHERE line_number = 1
), b AS (SELECT *, regexp_replace(lower(raw_name), '[-/ ]', '_', 'g') AS base FROM h)
SELECT source_file_name, position::INT AS position, raw_name,
    CASE WHEN row_number() OVER (PARTITION BY source_file_name, base ORDER BY position) = 1 THEN base
         ELSE base || '_' || row_number() OVER (PARTITION BY source_file_name, base ORDER BY position)::VARCHAR END AS column_name
FROM b
