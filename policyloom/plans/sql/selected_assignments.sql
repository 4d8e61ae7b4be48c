-- The only date-valid candidate of an application, or else its open-ended ones, if the agent is known.
SELECT *, (sum(valid_flag) OVER (PARTITION BY pos_application_rk))::BIGINT AS valid_sum
FROM {agent_candidates}
QUALIFY valid_agntnum = 1 AND CASE valid_sum WHEN 1 THEN valid_flag ELSE current_dt END = 1
