-- Each row of the scope with its newest application's number, or else the newest number on a receipt.
SELECT s.chdrnum, coalesce(a.pos_application_no, r.ttmprcno) AS pos_application_no
FROM {policy_scope} s
LEFT JOIN {newest_applications} a ON a.policy_no = s.chdrnum
LEFT JOIN (
    FROM {receipt}
    WHERE ttmprcno IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY chdrnum ORDER BY datime DESC NULLS FIRST) = 1
) r ON r.chdrnum = s.chdrnum
