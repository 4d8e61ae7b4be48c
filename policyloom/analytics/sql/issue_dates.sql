-- The earliest valid first-issue date of each issued policy.
SELECT chdrnum, min({ymd:hoissdte}) AS issue_date
FROM {proposal}
GROUP BY chdrnum
HAVING issue_date IS NOT NULL
