-- The employee's agent assignments for each application without an agency code.
SELECT
    s.pos_application_rk, s.proposal_dt, s.fls_agency_cd, {padded:s.fls_cd} AS fls_cd,
    held.pernr, held.begda, held.subty, held.endda, held.agntnum,
    (a.proposal_received_dt::DATE BETWEEN held.begda AND held.endda IS TRUE)::INT AS valid_flag,
    (held.endda::TEXT LIKE '%99-12-31' IS TRUE)::INT AS current_dt,
    '2' AS agntcoy,
    (g.agtype IS NOT NULL)::INT AS valid_agntnum
FROM {agent_assignments} held
JOIN (FROM {application_spine} WHERE fls_agency_cd IS NULL) s ON s.fls_cd = held.pernr::TEXT
LEFT JOIN (FROM {agent} WHERE agntcoy = '2') g ON g.agntnum = held.agntnum
LEFT JOIN {applications} a ON a.pos_application_rk = s.pos_application_rk
