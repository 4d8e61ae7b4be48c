-- Each policy's referrer code and the record of its partner branch.
SELECT DISTINCT chdrnum AS policy_no, credit.lg_cd, b.* EXCLUDE (lg_code, branch_status)
FROM {policies}
LEFT JOIN {policy_attribution} credit USING (chdrnum)
LEFT JOIN {partner_branches} b ON b.lg_code = credit.repnum
