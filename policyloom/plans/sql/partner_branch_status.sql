-- The status of the partner branch of each policy's representatives.
SELECT DISTINCT chdrnum AS policy_no, b.branch_status AS status
FROM {policies}
LEFT JOIN {policy_attribution} credit USING (chdrnum)
LEFT JOIN {partner_branches} b ON b.lg_code = credit.repnum
