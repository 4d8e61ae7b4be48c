-- The 30-column policy report.
FROM {unfiltered_report}
WHERE NOT starts_with(policy_no, '8')
    AND policy_status <> 'QR'
    AND sub_channel NOT IN ('XYZ', 'XYZ Upsell', 'OL-XYZ')
    AND NOT (conversion_dt IS NULL AND application_status_rk IS NOT NULL)
