-- The share of each issue month's regular-premium policies that paid into their 13th, 25th and 37th month.
SELECT
    issue_month, policy_month, count(*) AS policy_count,
    count(*) FILTER (date_diff('month', issue_month, paid_to) >= policy_month) AS persisting_count,
    persisting_count / policy_count AS persistency
FROM (
    SELECT date_trunc('month', issue_date)::DATE AS issue_month, paid_to, unnest([13, 25, 37]) AS policy_month
    FROM (SELECT chdrnum, max({ymd:ptdate}) AS paid_to FROM {policies} WHERE billfreq <> '00' GROUP BY chdrnum)
    JOIN {issue_dates} USING (chdrnum)
    WHERE paid_to IS NOT NULL
)
WHERE date_diff('month', issue_month, DATE '2021-09-01') >= policy_month
GROUP BY issue_month, policy_month
