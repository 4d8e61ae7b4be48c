-- The report's rows, policies and amounts per conversion month.
SELECT
    coalesce(strftime(strptime(conversion_dt, '%d/%m/%Y'), '%Y-%m'), 'none') AS conversion_month,
    count(*) AS row_count, count(DISTINCT policy_no) AS policy_count,
    sum(premium_amt) AS premium_total, sum(sum_assured) AS sum_assured_total
FROM {policy_report}
GROUP BY conversion_month
