-- The number and the sums of each policy's in-force covers.
SELECT chdrnum, count(*) AS covers, sum(sumins) AS sumins, sum(instprem) AS instprem, sum(singp) AS singp
FROM {inforce}
WHERE chdrnum IS NOT NULL
GROUP BY chdrnum
