-- The acceptable lead with the lowest id of each attributed application.
SELECT DISTINCT
    offer_num AS pos_application_no, lead_num, created, status_cd, created_by, x_channel_partner, x_fulfiller_id,
    src_id, x_lg_id, lg_code, branch_code, fulfiller_agntnum, campaign_num, agntnum, payclt
FROM {acceptable_leads} l
SEMI JOIN {policy_application} a ON a.pos_application_no = l.offer_num
QUALIFY row_id = min(row_id) OVER (PARTITION BY offer_num)
