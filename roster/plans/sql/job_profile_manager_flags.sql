-- Manager flags per job profile of the latest catalogue drop.
WITH jp AS (SELECT DISTINCT * FROM job_profiles WHERE dt = (SELECT max(dt) FROM job_profiles)),
k AS (SELECT *, upper(regexp_replace(trim(management_level_code), '[_ ]+', ' ', 'g')) AS lk,
             upper(regexp_replace(trim(job_category_code), '[_ ]+', ' ', 'g')) AS ck FROM jp)
SELECT job_profile_id, management_level_code, job_category_code,
    CASE WHEN lk = 'MLH PROFESSIONAL' THEN false
         WHEN lk IN ('MLH MANAGEMENT HIERARCHY', 'MLH MANAGEMENT', 'MLH SENIOR MANAGEMENT', 'MLH SENIOR LEADERSHIP',
                     'MLH EXECUTIVE', 'MLH SENIOR EXECUTIVE', 'MLH GROUP HEAD', 'MLH CEO') THEN true END AS is_manager,
    coalesce(ck = 'JC PEOPLE MANAGER', false) AS is_people_manager
FROM k
