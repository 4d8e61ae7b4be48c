-- The last income above 0 that each policy's owner declared by the issue day.
SELECT chdrnum, cownnum, issue_date, datime AS declared_at, zyearinc01 AS income
FROM (SELECT DISTINCT chdrnum, cownnum FROM {policies} WHERE cownnum IS NOT NULL)
JOIN {issue_dates} USING (chdrnum)
LEFT JOIN (FROM {income} WHERE zyearinc01 > 0) ON clntnum = cownnum AND datime::DATE <= issue_date
QUALIFY row_number() OVER (PARTITION BY chdrnum, cownnum ORDER BY datime DESC, zyearinc01 DESC) = 1
