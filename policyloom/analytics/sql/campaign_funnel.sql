-- How far each campaign's leads got.
SELECT
    src_id,
    min(c.src_num) AS campaign_num,
    count(DISTINCT l.row_id) AS lead_count,
    count(DISTINCT l.row_id) FILTER (offer_num IS NOT NULL) AS offered_count,
    count(DISTINCT l.row_id) FILTER (pos_application_no IS NOT NULL) AS applied_count,
    count(DISTINCT l.row_id) FILTER (chdrnum IS NOT NULL) AS issued_count,
    count(DISTINCT chdrnum) AS policy_count
FROM {leads} l
LEFT JOIN {campaign} c ON c.row_id = src_id
LEFT JOIN {applications} ON pos_application_no = offer_num
LEFT JOIN {issue_dates} ON chdrnum = policy_no
GROUP BY src_id
