-- Attributed business by zone, region and branch, a policy counting once in each group.
WITH credits AS (
    SELECT
        rollup_level, chdrnum, repnum, sumins,
        if(rollup_level >= 1, b.branch_zone, NULL) AS branch_zone,
        if(rollup_level >= 2, b.branch_region, NULL) AS branch_region,
        if(rollup_level >= 3, b.branch_code, NULL) AS branch_code
    FROM {policy_attribution}
    JOIN (SELECT *, unnest([0, 1, 2, 3]) AS rollup_level FROM {partner_branches}) b ON b.lg_code = repnum
    LEFT JOIN {inforce_totals} USING (chdrnum)
)
SELECT
    rollup_level, branch_zone, branch_region, branch_code,
    count(DISTINCT chdrnum) AS policy_count, count(DISTINCT repnum) AS representative_count,
    coalesce(sum(sumins) FILTER (mention = 1), 0) AS sum_assured
FROM (
    SELECT *, row_number() OVER (PARTITION BY rollup_level, branch_zone, branch_region, branch_code, chdrnum) AS mention
    FROM credits
)
GROUP BY rollup_level, branch_zone, branch_region, branch_code
