-- Per channel and rule: the policies decided, those given a representative, and those given a known branch.
SELECT
    channel, rule_no,
    count(DISTINCT chdrnum) AS policy_count,
    count(DISTINCT chdrnum) FILTER (repnum IS NOT NULL) AS attributed_count,
    count(DISTINCT chdrnum) FILTER (b.lg_code IS NOT NULL) AS branch_count
FROM {attribution_decisions}
LEFT JOIN {partner_branches} b ON b.lg_code = repnum
WHERE chdrnum IS NOT NULL
GROUP BY channel, rule_no
