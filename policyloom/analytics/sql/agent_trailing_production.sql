-- Each agent's production per month and over twelve months.
SELECT
    *,
    (sum(policy_count) OVER twelve)::BIGINT AS trailing_policies,
    sum(sum_assured) OVER twelve AS trailing_sum_assured
FROM (
    SELECT
        agntnum, date_trunc('month', issue_date)::DATE AS issue_month,
        count(*) AS policy_count, coalesce(sum(sumins), 0) AS sum_assured
    FROM (SELECT DISTINCT chdrnum, agntnum FROM {policies} WHERE agntnum IS NOT NULL)
    JOIN {issue_dates} USING (chdrnum)
    LEFT JOIN {inforce_totals} USING (chdrnum)
    GROUP BY agntnum, issue_month
)
WINDOW twelve AS (PARTITION BY agntnum ORDER BY issue_month RANGE INTERVAL 11 MONTH PRECEDING)
