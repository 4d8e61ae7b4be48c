-- The ends of premiums and of risk, from the pending base cover's text or else the in-force one's.
SELECT DISTINCT policy_no, {shown:premiums_end} AS prem_cess_date, {shown:risk_ends} AS risk_cess_date
FROM (
    SELECT
        chdrnum AS policy_no,
        if(p.prem_cess_date IS NULL, {ymd:i.prem_cess_date}, {ymd:p.prem_cess_date}) AS premiums_end,
        if(p.risk_cess_date IS NULL, {ymd:i.risk_cess_date}, {ymd:p.risk_cess_date}) AS risk_ends
    FROM {policies}
    LEFT JOIN (FROM {pending} WHERE rider = '00') p USING (chdrnum)
    LEFT JOIN (FROM {inforce} WHERE rider = '00') i USING (chdrnum)
)
