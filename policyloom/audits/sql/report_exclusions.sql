-- The rules that the rows of each unreported policy fail.
WITH dropped AS (FROM {unfiltered_report} ANTI JOIN {policy_report} USING (policy_no))
SELECT policy_no, 'number' AS reason FROM dropped WHERE starts_with(policy_no, '8')
UNION SELECT policy_no, 'sub_channel' FROM dropped WHERE coalesce(sub_channel, 'XYZ') IN ('XYZ', 'XYZ Upsell', 'OL-XYZ')
UNION SELECT policy_no, 'status' FROM dropped WHERE coalesce(policy_status, 'QR') = 'QR'
UNION SELECT policy_no, 'not_converted' FROM dropped WHERE conversion_dt IS NULL AND application_status_rk IS NOT NULL
