-- Of the acceptable leads that name an attributed policy, the one with the lowest id of each offer.
SELECT DISTINCT
    x_proposal_num AS chdrnum, lead_num, created, status_cd, created_by, x_channel_partner, x_fulfiller_id,
    src_id, x_lg_id, lg_code, branch_code, fulfiller_agntnum, campaign_num, agntnum, payclt
FROM {acceptable_leads} l
SEMI JOIN {policy_application} a ON a.chdrnum = l.x_proposal_num
QUALIFY row_id = min(row_id) OVER (PARTITION BY offer_num)
