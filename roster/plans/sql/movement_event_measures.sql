-- Hire, rehire, promotion-process and termination measures on dates with a job transaction.
WITH job_r AS (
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
), spine AS (
    SELECT employee_id, transaction_effective_date AS d FROM job_win
    UNION SELECT employee_id, transaction_effective_date FROM pay_win
    UNION SELECT employee_id, transaction_effective_date FROM org_win
), dim AS (
    SELECT s.employee_id, s.d,
        (SELECT max(x.transaction_effective_date) FROM job_win x WHERE x.employee_id = s.employee_id AND x.transaction_effective_date <= s.d) AS jd,
        (SELECT max(x.transaction_effective_date) FROM pay_win x WHERE x.employee_id = s.employee_id AND x.transaction_effective_date <= s.d) AS pd,
        (SELECT max(x.transaction_effective_date) FROM org_win x WHERE x.employee_id = s.employee_id AND x.org_type = 'Cost Center' AND x.transaction_effective_date <= s.d) AS ccd,
        (SELECT max(x.transaction_effective_date) FROM org_win x WHERE x.employee_id = s.employee_id AND x.org_type = 'Company' AND x.transaction_effective_date <= s.d) AS cod,
        (SELECT max(x.transaction_effective_date) FROM org_win x WHERE x.employee_id = s.employee_id AND x.org_type = 'Supervisory' AND x.transaction_effective_date <= s.d) AS supd
    FROM spine s
), wide AS (
    SELECT dim.employee_id, dim.d AS effective_date_from,
        coalesce((SELECT min(y.d) FROM spine y WHERE y.employee_id = dim.employee_id AND y.d > dim.d) - 1, DATE '9999-12-31') AS effective_date_to,
        CASE upper(trim(j.worker_status))
        WHEN 'ACTIVE' THEN 'A'
        WHEN 'ON LEAVE' THEN 'L'
        WHEN 'TERMINATED' THEN CASE
            WHEN dim.d <= j.pay_through_date AND j.termination_date < j.pay_through_date THEN 'U'
            WHEN coalesce(j.retired, false) THEN 'R'
            WHEN upper(trim(j.primary_termination_reason)) = 'TER-DEA' THEN 'D'
            ELSE 'T' END
        ELSE '' END AS status_code,
        j.job_profile_id, j.supervisory_organization, j.location, j.manager_id, j.work_model_type,
        j.transaction_effective_date AS job_date, j.action, j.action_reason,
        j.primary_termination_category, j.primary_termination_reason,
        p.compensation_grade_proposed, p.base_pay_proposed_amount,
        cc.organization_id AS cost_center_id, co.organization_id AS company_id, sup.organization_id AS sup_org_id,
        dim.d = (SELECT max(y.d) FROM spine y WHERE y.employee_id = dim.employee_id) AS is_current_job_row
    FROM dim
    LEFT JOIN job_win j ON j.employee_id = dim.employee_id AND j.transaction_effective_date = dim.jd
    LEFT JOIN pay_win p ON p.employee_id = dim.employee_id AND p.transaction_effective_date = dim.pd
    LEFT JOIN org_win cc ON cc.employee_id = dim.employee_id AND cc.org_type = 'Cost Center' AND cc.transaction_effective_date = dim.ccd
    LEFT JOIN org_win co ON co.employee_id = dim.employee_id AND co.org_type = 'Company' AND co.transaction_effective_date = dim.cod
    LEFT JOIN org_win sup ON sup.employee_id = dim.employee_id AND sup.org_type = 'Supervisory' AND sup.transaction_effective_date = dim.supd
), lv AS (
    SELECT job_profile_id AS lv_jp, any_value(management_level_code) AS level_code, any_value(job_matrix) AS job_matrix,
        CASE upper(trim(any_value(management_level_code)))
            WHEN 'MLH_PROFESSIONAL' THEN 1 WHEN 'MLH_MANAGEMENT' THEN 2 WHEN 'MLH_SENIOR_MANAGEMENT' THEN 3
            WHEN 'MLH_SENIOR_LEADERSHIP' THEN 4 WHEN 'MLH_EXECUTIVE' THEN 5 WHEN 'MLH_SENIOR_EXECUTIVE' THEN 6
            WHEN 'MLH_GROUP_HEAD' THEN 7 WHEN 'MLH_CEO' THEN 8 END AS level_rank
    FROM job_profiles WHERE dt = (SELECT max(dt) FROM job_profiles) GROUP BY job_profile_id
), m AS (
    SELECT w.*, lv.level_code, lv.level_rank, lv.job_matrix,
        lag(status_code) OVER e AS p_status, lag(job_profile_id) OVER e AS p_job,
        lag(compensation_grade_proposed) OVER e AS p_grade, lag(lv.level_code) OVER e AS p_level_code,
        lag(lv.level_rank) OVER e AS p_level_rank, lag(lv.job_matrix) OVER e AS p_matrix,
        lag(base_pay_proposed_amount) OVER e AS p_pay, lag(company_id) OVER e AS p_company,
        lag(cost_center_id) OVER e AS p_cc, lag(location) OVER e AS p_location,
        lag(supervisory_organization) OVER e AS p_sup, lag(work_model_type) OVER e AS p_wm
    FROM wide w LEFT JOIN lv ON lv.lv_jp = w.job_profile_id
    WHERE w.effective_date_from <= DATE '2025-12-31'
    WINDOW e AS (PARTITION BY w.employee_id ORDER BY w.effective_date_from)
), b AS (
    SELECT m.*, (status_code IN ('A', 'L') AND coalesce(p_status IN ('A', 'L'), false)) AS both_in,
        upper(coalesce(job_profile_id, '')) <> upper(coalesce(p_job, '')) AS job_chg,
        upper(coalesce(compensation_grade_proposed, '')) <> upper(coalesce(p_grade, '')) AS grade_chg,
        coalesce(upper(compensation_grade_proposed) > upper(p_grade), false) AS grade_up,
        coalesce(upper(compensation_grade_proposed) < upper(p_grade), false) AS grade_down
    FROM m
), ev AS (
    SELECT b.*, job_date = effective_date_from AS own,
        upper(trim(coalesce(action_reason, ''))) AS rsn, upper(trim(coalesce(action, ''))) AS act,
        upper(trim(coalesce(primary_termination_category, ''))) AS cat,
        upper(trim(coalesce(primary_termination_reason, ''))) AS trs
    FROM b
), f AS (
    SELECT ev.*,
        (own AND rsn = 'HIRE') AS ext, (own AND rsn = 'CHANGE JOB' AND act LIKE '%JOB APPLICATION%') AS inte,
        (own AND cat = 'INVOLUNTARY') AS inv,
        (own AND cat = 'INVOLUNTARY' AND (trs LIKE '%LAYOFF%' OR trs LIKE '%RESTRUCTUR%' OR trs LIKE '%REDUCTION%' OR trs LIKE '%REDUNDAN%')) AS struct_t
    FROM ev
)
SELECT employee_id, effective_date_from AS effective_date,
    ext::INT AS external_hire_count, inte::INT AS internal_hire_count, (ext OR inte)::INT AS hire_count,
    (own AND rsn LIKE '%REHIRE%')::INT AS rehire_count,
    (own AND rsn LIKE '%PROMOTION%')::INT AS promotion_count_business_process,
    (own AND (act LIKE '%TERMINAT%' OR (status_code = 'T' AND coalesce(p_status IN ('A', 'L'), false))))::INT AS termination_count,
    (own AND cat = 'VOLUNTARY')::INT AS voluntary_termination_count,
    inv::INT AS involuntary_termination_count,
    (own AND cat = 'VOLUNTARY')::INT AS regrettable_termination_count,
    struct_t::INT AS structured_termination_count,
    (inv AND NOT struct_t)::INT AS unstructured_termination_count
FROM f
