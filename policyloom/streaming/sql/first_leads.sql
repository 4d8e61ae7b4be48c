-- The acceptable lead with the lowest id of each offer.
SELECT DISTINCT offer_num, row_id, created, lg_code, branch_code, x_channel_partner
FROM {acceptable_leads}
WHERE offer_num IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY offer_num)
