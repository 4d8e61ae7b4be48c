-- Each holding against all that its owner let lapse in the year before its issue.
SELECT
    fresh.chdrnum, cownnum, fresh.issue_date,
    count(*) OVER (PARTITION BY fresh.chdrnum, cownnum) AS replaced_count,
    lapsed.chdrnum AS replaced_chdrnum,
    (fresh.issue_date - lapsed.lapse_date)::INT AS gap_days,
    list_has_any(fresh.agents, lapsed.agents) AS same_agent
FROM {issued_holdings} fresh JOIN {issued_holdings} lapsed USING (cownnum)
WHERE gap_days BETWEEN 0 AND 365
QUALIFY row_number() OVER (PARTITION BY fresh.chdrnum, cownnum ORDER BY gap_days, lapsed.chdrnum) = 1
