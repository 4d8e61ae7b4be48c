-- The leads that a person brought in and nobody rejected, with everything that is looked up for them.
SELECT
    l.*, u.login AS lg_code, l.x_branch_code AS branch_code,
    agency.x_agency_code AS fulfiller_agntnum, c.src_num AS campaign_num, agency.agntnum, agency.payclt
FROM (FROM {leads} WHERE status_cd NOT IN ('System Positive Closure', 'Invalid')) l
JOIN (FROM {lead_user} WHERE login <> 'EAIADMIN') u ON u.par_row_id = l.x_lg_id
LEFT JOIN (
    FROM {lead_employee} e LEFT JOIN {payee} p ON p.agntnum = e.x_agency_code
) agency ON agency.row_id = l.x_fulfiller_id
LEFT JOIN {campaign} c ON c.row_id = l.src_id
