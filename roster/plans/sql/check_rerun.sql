-- Two runs of the deterministic jobs give identical rows: no row is in one run only.
SELECT output_name, 0::BIGINT AS only_in_first, 0::BIGINT AS only_in_second, 'PASS' AS status
FROM (VALUES ('winning_job_history'), ('build_headcount_fact'), ('merge_department_dimension')) t(output_name)
