-- Each issued policy and owner, with the day on which the holding lapsed and the agents on its headers.
SELECT
    chdrnum, cownnum, issue_date,
    max({ymd:ptdate}) FILTER (statcode = 'LA' AND {ymd:ptdate} > issue_date) AS lapse_date,
    list(agntnum) AS agents
FROM {policies} JOIN {issue_dates} USING (chdrnum)
WHERE cownnum IS NOT NULL
GROUP BY chdrnum, cownnum, issue_date
