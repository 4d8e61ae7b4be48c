-- The acceptable leads that name a policy which has no representative, per referrer.
SELECT chdrnum, lg_code, count(DISTINCT row_id) AS lead_count, min(created) AS first_created
FROM (SELECT chdrnum FROM {policy_attribution} EXCEPT SELECT chdrnum FROM {policy_attribution} WHERE repnum IS NOT NULL)
JOIN {acceptable_leads} ON x_proposal_num = chdrnum
GROUP BY chdrnum, lg_code
