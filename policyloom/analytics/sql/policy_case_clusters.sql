-- Each policy with the lowest of all the policies that shared application numbers chain it to.
WITH RECURSIVE ties AS (
    FROM (
        SELECT chdrnum, ttmprcno AS number FROM {receipt}
        UNION SELECT policy_no, pos_application_no FROM {applications}
    )
    SEMI JOIN {policies} USING (chdrnum)
),
reach (chdrnum, other) AS (
    SELECT chdrnum, chdrnum FROM {policies}
    UNION
    SELECT r.chdrnum, b.chdrnum FROM reach r JOIN ties a ON a.chdrnum = r.other JOIN ties b USING (number)
)
SELECT
    r.chdrnum, min(other) AS case_id,
    count(DISTINCT other) AS policy_count, count(DISTINCT number) AS application_count
FROM reach r
LEFT JOIN ties t ON t.chdrnum = r.other
GROUP BY r.chdrnum
