-- Each policy with its newest application's number, or else whatever its newest receipt quotes.
SELECT DISTINCT h.chdrnum AS policy_no, coalesce(a.pos_application_no, r.ttmprcno) AS application_no
FROM {policies} h
LEFT JOIN {newest_applications} a ON a.policy_no = h.chdrnum
LEFT JOIN (
    FROM {receipt} QUALIFY rank() OVER (PARTITION BY chdrnum ORDER BY datime DESC NULLS FIRST) = 1
) r ON r.chdrnum = h.chdrnum
