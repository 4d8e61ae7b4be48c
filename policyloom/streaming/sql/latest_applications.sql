-- The distinct newest applications of each policy.
SELECT DISTINCT policy_no, pos_application_rk, pos_application_no, record_created_dt FROM {newest_applications}
