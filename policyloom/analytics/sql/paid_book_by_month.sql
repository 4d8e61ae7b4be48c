-- The policies that were issued by each month end and paid beyond it.
SELECT cnttype, month_end, count(*) AS policy_count, coalesce(sum(sumins), 0) AS sum_assured
FROM (SELECT chdrnum, cnttype, max({ymd:ptdate}) AS paid_to FROM {policies} WHERE cnttype IS NOT NULL GROUP BY ALL)
JOIN {issue_dates} USING (chdrnum)
LEFT JOIN {inforce_totals} USING (chdrnum)
JOIN (
    SELECT last_day(unnest(generate_series(DATE '2017-01-01', DATE '2021-09-01', INTERVAL 1 MONTH))) AS month_end
) ON issue_date <= month_end AND month_end < paid_to
GROUP BY cnttype, month_end
