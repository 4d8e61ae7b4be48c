-- The channels that only one of the two lists gives an agent.
SELECT *, (SELECT count(DISTINCT chdrnum) FROM {policies} h WHERE h.agntnum = lone.agntnum) AS policy_count
FROM (
    SELECT *, 'agent_channel' AS only_in FROM (FROM {agent_channel} EXCEPT FROM {hierarchy})
    UNION ALL
    SELECT *, 'hierarchy' FROM (FROM {hierarchy} EXCEPT FROM {agent_channel})
) lone
WHERE agntnum IS NOT NULL
