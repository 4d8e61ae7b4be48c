-- The step at which each application without an agency code failed to get one.
SELECT
    pos_application_rk,
    CASE
        WHEN employees = 0 THEN 'no_employee'
        WHEN candidates IS NULL THEN 'no_assignment'
        WHEN known = 0 THEN 'no_known_agent'
        ELSE 'none_selected'
    END AS reason,
    coalesce(candidates, 0) AS candidate_rows
FROM (SELECT pos_application_rk FROM {agency_code_resolution} GROUP BY ALL HAVING count(fls_agency_cd) = 0)
JOIN (
    SELECT pos_application_rk, count(fls_cd) AS employees FROM {application_spine} GROUP BY ALL
) USING (pos_application_rk)
LEFT JOIN (
    SELECT pos_application_rk, count(*) AS candidates, sum(valid_agntnum) AS known FROM {agent_candidates} GROUP BY ALL
) USING (pos_application_rk)
