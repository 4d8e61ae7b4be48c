-- The report's converted policies, once each, by month, channel and line of business.
SELECT
    (3 - bit_count(grouping(conversion_month, channel, lob)))::INT AS rollup_level, conversion_month, channel, lob,
    count(*) AS policy_count, coalesce(sum(premium), 0) AS premium_total, coalesce(sum(cover), 0) AS sum_assured_total
FROM (
    SELECT
        strftime(min(strptime(conversion_dt, '%d/%m/%Y')), '%Y-%m') AS conversion_month,
        min(channel) AS channel, min(lob) AS lob, max(premium_amt) AS premium, max(sum_assured) AS cover
    FROM {policy_report}
    WHERE conversion_dt IS NOT NULL
    GROUP BY policy_no
)
GROUP BY ROLLUP (conversion_month, channel, lob)
HAVING policy_count > 0
