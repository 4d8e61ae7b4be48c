-- The terms that each header yields: a group policy's own, or those of its base covers.
SELECT header_id, policy_no, zppterm AS premium_paying_term, zpolterm AS policy_term
FROM {numbered_headers}
LEFT JOIN {group_term} USING (chdrnum)
WHERE is_group
UNION
SELECT header_id, policy_no, coalesce(p.prem_cess_term, i.prem_cess_term), coalesce(p.risk_cess_term, i.risk_cess_term)
FROM {numbered_headers}
LEFT JOIN (FROM {pending} WHERE rider = '00') p USING (chdrnum)
LEFT JOIN (FROM {inforce} WHERE rider = '00') i USING (chdrnum)
WHERE NOT is_group
