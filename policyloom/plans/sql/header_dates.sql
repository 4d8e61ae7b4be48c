-- The conversion, issue and paid-to dates that each header yields.
SELECT DISTINCT
    header_id, policy_no,
    {shown:converted_on} AS conversion_dt, {shown:issued_on} AS policy_issue_dt, {shown:paid_to} AS paid_to_dt
FROM (
    SELECT
        header_id, policy_no,
        coalesce({ymd:p.hoissdte}, {ymd:t.full_date}) AS converted_on,
        {ymd:p.hissdte} AS issued_on,
        if(is_group, {ymd:m.ptdate}, {ymd:h.ptdate}) AS paid_to
    FROM {numbered_headers} h
    LEFT JOIN {proposal} p USING (chdrnum)
    LEFT JOIN (
        SELECT chdrnum, '20' || transaction_date AS full_date FROM {group_txn} WHERE tranno = 1 AND batctrcde = 'T903'
    ) t USING (chdrnum)
    LEFT JOIN (FROM {group_member} WHERE dpntno = '00') m USING (chdrnum)
)
