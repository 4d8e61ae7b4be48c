-- Each policy's application status and non-resident flag.
SELECT DISTINCT policy_no, application_status_rk, nri
FROM {header_applications}
LEFT JOIN {newest_residency} USING (policy_no)
