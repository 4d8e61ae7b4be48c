-- Each group policy's members and plans.
WITH members AS (
    SELECT *, max(paid_to) OVER (PARTITION BY chdrnum) AS furthest
    FROM (SELECT chdrnum, dpntno, if(dpntno = '00', {ymd:ptdate}, NULL) AS paid_to FROM {group_member})
)
SELECT
    h.chdrnum,
    count(*) FILTER (dpntno = '00') AS member_count,
    count(*) FILTER (dpntno <> '00') AS dependant_count,
    min(paid_to) AS paid_to_min,
    max(paid_to) AS paid_to_max,
    count(*) FILTER (paid_to < furthest) AS behind_count,
    (SELECT count(DISTINCT planno) FROM {group_plan} p WHERE p.chdrnum = h.chdrnum) AS plan_count,
    EXISTS (FROM {group_extra} x WHERE x.chdrnum = h.chdrnum) AS has_extra
FROM (SELECT DISTINCT chdrnum FROM {policies} WHERE chdrnum LIKE '9%') h
LEFT JOIN members m ON m.chdrnum = h.chdrnum
GROUP BY h.chdrnum
