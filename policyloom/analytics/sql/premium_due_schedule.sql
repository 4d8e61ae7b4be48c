-- The instalments that fall due from October 2021 to September 2022.
WITH billed AS (
    SELECT chdrnum, cnttype, billfreq, {ymd:ptdate} AS paid_to
    FROM {policies}
    WHERE statcode = 'IF' AND billfreq IN ('01', '02', '04', '12') AND paid_to IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chdrnum ORDER BY paid_to DESC, billfreq, cnttype NULLS LAST) = 1
),
due AS (
    SELECT *, unnest(generate_series(DATE '2021-10-01', DATE '2022-09-01', INTERVAL 1 MONTH))::DATE AS due_month
    FROM billed
)
SELECT cnttype, due_month, count(DISTINCT chdrnum) AS policy_count, sum(instprem) AS premium_due
FROM due
JOIN {inforce} USING (chdrnum)
WHERE instprem IS NOT NULL
    AND date_diff('month', paid_to, due_month) >= 0
    AND date_diff('month', paid_to, due_month) % (12 // billfreq::INT) = 0
    AND (date_diff('month', due_month, {ymd:prem_cess_date}) > 0) IS NOT FALSE
GROUP BY cnttype, due_month
