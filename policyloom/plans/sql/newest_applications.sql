-- The applications that are the newest of their policy.
FROM {applications}
WHERE policy_no IS NOT NULL
QUALIFY rank() OVER (PARTITION BY policy_no ORDER BY record_created_dt DESC NULLS FIRST) = 1
