-- The distribution of the days from receipt to issue, by product and year.
SELECT
    cnttype, year(issue_date)::INT AS issue_year, count(*) AS policy_count, avg(waited) AS mean_days,
    list_sort(list(waited))[(policy_count + 1) // 2] AS median_days,
    list_sort(list(waited))[(9 * policy_count + 9) // 10] AS p90_days,
    max(waited) AS max_days
FROM (
    SELECT DISTINCT chdrnum, cnttype, issue_date, (issue_date - received_on)::INT AS waited
    FROM {policies}
    JOIN {issue_dates} USING (chdrnum)
    JOIN (
        SELECT policy_no AS chdrnum, min(proposal_received_dt)::DATE AS received_on
        FROM {applications}
        GROUP BY policy_no
    ) USING (chdrnum)
    WHERE cnttype IS NOT NULL AND waited >= 0
)
GROUP BY cnttype, issue_year
