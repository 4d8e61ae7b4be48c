-- Every combination of the rows that one header yields under each topic of the report.
SELECT DISTINCT
    policy_no, conversion_dt, policy_issue_dt, paid_to_dt, product_cd, product_name, policy_status, pips, p_np_ul, lob,
    frequency, payment_channel, premium_paying_term, policy_term, premium_amt, sum_assured, marryd, cltsex, cltdob,
    occupation_code, income01, income02, client_no, rmblphone_clean, zpanno_clean, status, channel, sub_channel,
    application_status_rk, nri
FROM {header_dates}
JOIN {header_billing} USING (header_id, policy_no)
JOIN {header_terms} USING (header_id, policy_no)
JOIN {header_amounts} USING (header_id, policy_no)
JOIN {header_owners} USING (header_id, policy_no)
JOIN {header_applications} USING (header_id, policy_no)
JOIN {partner_branch_status} USING (policy_no)
LEFT JOIN {newest_residency} USING (policy_no)
