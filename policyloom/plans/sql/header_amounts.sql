-- The premium and the sum assured that each header yields.
SELECT DISTINCT
    header_id, policy_no,
    if(billfreq = '00', singp_total, instprem_total) AS premium_amt,
    CASE WHEN NOT is_group THEN sumins_total WHEN cnttype NOT IN ('HRI', 'HRN') THEN fixsi END AS sum_assured
FROM {numbered_headers}
LEFT JOIN {cover_totals} USING (chdrnum)
LEFT JOIN (
    FROM {group_plan} QUALIFY rank() OVER (PARTITION BY chdrnum ORDER BY planno DESC NULLS FIRST) = 1
) USING (chdrnum)
