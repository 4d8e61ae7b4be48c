-- Every application key of either source, with each combination of its distributor and application rows.
SELECT k.pos_application_rk, d.fls_cd, d.fls_agency_cd, {shown:a.proposal_received_dt} AS proposal_dt
FROM (
    SELECT DISTINCT pos_application_rk FROM (FROM {distributor} UNION ALL BY NAME FROM {applications})
) k
LEFT JOIN {applications} a ON a.pos_application_rk = k.pos_application_rk
LEFT JOIN {distributor} d ON d.pos_application_rk = k.pos_application_rk
