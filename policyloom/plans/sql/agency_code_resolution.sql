-- The selected agent who started last, or else the application's own agency code.
SELECT s.pos_application_rk, coalesce(winner.agntnum, s.fls_agency_cd) AS fls_agency_cd
FROM {application_spine} s
LEFT JOIN (
    FROM {selected_assignments}
    QUALIFY rank() OVER (PARTITION BY pos_application_rk ORDER BY begda DESC NULLS FIRST) = 1
) winner USING (pos_application_rk)
